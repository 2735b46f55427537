import os
from decimal import Decimal as D

import pytest

from ledgerframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[4]", app="ledgerframe-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(items):
    from collections import Counter
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in items)


# A small made-up ledger: idle accounts, an exact zero, identical transactions, namesakes, a
# NULL name, a NULL amount, a NULL opening, an account with no owner and an orphan posting.
MEMBERS = [("m1", "Ann", "Lee"), ("m2", "Bob", "Kim"), ("m3", "Ann", "Lee"), ("m4", "Cy", None),
           ("m5", "Dee", "Fox")]
ACCOUNTS = [("c1", "m1"), ("c2", "m1"), ("c3", "m2"), ("c4", "m2"), ("c5", "m3"), ("c6", "m4"),
            ("c7", "m9"), ("l1", "m1"), ("l2", "m2"), ("l3", "m2"), ("l4", "m3")]
CHECKING = [("c1", "100.00"), ("c2", "-5.00"), ("c3", "0.30"), ("c4", "10.00"), ("c5", "0.00"),
            ("c6", "0.00"), ("c7", "-1.00")]
LOANS = [("l1", "1000.00"), ("l2", "500.00"), ("l3", "300.00"), ("l4", "100.00"), ("l5", "40.00"),
         ("l6", None)]
TRANSACTIONS = [("c1", "-150.00"), ("c3", "-0.10"), ("c3", "-0.20"), ("c4", "-30.00"),
                ("c4", "-30.00"), ("c5", "-50.00"), ("c6", "-50.00"), ("c6", None),
                ("l1", "-1200.50"), ("l2", "-500.00"), ("l4", "25.25"), ("l6", "7.00"),
                ("zz", "-999.00")]


def money(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def ledger_tables(spark):
    def df(data, schema):
        return spark.createDataFrame(data, schema)

    m = df([(g, f, la, None) for g, f, la in MEMBERS],
           "member_guid string, first_name string, last_name string, dob date")
    a = df([(g, m_, None) for g, m_ in ACCOUNTS],
           "account_guid string, member_guid string, creation_date date")
    c = df([(g, money(v)) for g, v in CHECKING], "account_guid string, starting_balance decimal(38,2)")
    lo = df([(g, money(v)) for g, v in LOANS], "account_guid string, starting_debt decimal(38,2)")
    t = df([(g, money(v), None) for g, v in TRANSACTIONS],
           "account_guid string, transaction_amount decimal(38,2), post_date date")
    return m, a, c, lo, t
