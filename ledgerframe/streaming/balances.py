"""Streaming jobs over arriving transactions (and drops).

Transactions arrive as a streaming DataFrame. Per-account totals are a stateful streaming
aggregation with no watermark: late postings, however old, update their account like any
other, and the state (kept in the checkpoint) holds one row per account. Each micro-batch
emits the accounts it changed with their *absolute* totals ("update" mode), and a
``foreachBatch`` sink folds them into result tables that are idempotent per batch, so a restart
from the checkpoint never counts a row twice.

Report groups (owner, account and opening figure, with their join multiplicity ``n``) come from
static tables and are computed once; a batch touches only the groups of the accounts it
changed, and their balance is ``opening + n * net`` with the account's total ``net``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ledger import MONEY, money, product_rows
from ..session import materialize
from .tables import BucketedTable, VersionedTable

NET_SCHEMA = "account_guid string, rows bigint, net decimal(38,2), last_post_date date"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def account_totals(tx_stream: DataFrame) -> DataFrame:
    """Streaming per-account totals: ``rows``, ``net`` and ``last_post_date`` (NULL key kept)."""
    return tx_stream.groupBy("account_guid").agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("transaction_amount")).alias("net"),
        F.max("post_date").alias("last_post_date"))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, STATE_STORE)


def start_account_net(tx_stream: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep ``table_path`` holding the current totals of every account seen so far."""
    spark = tx_stream.sparkSession
    _use_rocksdb(spark)
    table = BucketedTable(spark, table_path, ["account_guid"], NET_SCHEMA, buckets)

    def sink(updates: DataFrame, epoch: int) -> None:
        table.upsert(updates)

    return (account_totals(tx_stream).writeStream.outputMode("update")
            .foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_account_net(spark: SparkSession, table_path: str) -> DataFrame:
    return BucketedTable(spark, table_path, ["account_guid"], NET_SCHEMA).read()


# -- report groups -----------------------------------------------------------------------------
GROUP_SCHEMA = ("member_guid string, first_name string, last_name string, account_guid string, "
                "opening decimal(38,2), n bigint, current_balance decimal(38,2)")
GROUP_KEYS = ["member_guid", "first_name", "last_name", "account_guid", "opening"]


def owned_groups(members: DataFrame, accounts: DataFrame, product: DataFrame,
                 opening: str) -> DataFrame:
    """Owner-account groups of a member report with their join multiplicity ``n``."""
    return (members.select("member_guid", "first_name", "last_name")
            .join(accounts.select("member_guid", "account_guid"), "member_guid")
            .join(product.select("account_guid", money(F.col(opening)).alias("opening")),
                  "account_guid")
            .groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n")))


def loan_groups(loans: DataFrame) -> DataFrame:
    """Loan groups of the total-assets figure (no owner), keyed like report groups."""
    return (loans.select("account_guid", money(F.col("starting_debt")).alias("opening"))
            .groupBy("account_guid", "opening").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(None).cast("string").alias("member_guid"),
                    F.lit(None).cast("string").alias("first_name"),
                    F.lit(None).cast("string").alias("last_name"), "account_guid", "opening",
                    "n"))


def _balance(groups: DataFrame, nets: DataFrame) -> DataFrame:
    joined = groups.join(nets.select("account_guid", "net"), "account_guid")
    return joined.select(*GROUP_KEYS, "n", money(
        F.col("opening") + F.col("n") * F.coalesce("net", F.lit(0).cast(MONEY)))
        .alias("current_balance"))


FIGURE_SCHEMA = "total decimal(38,2), positives bigint"


def start_group_balances(tx_stream: DataFrame, groups: DataFrame, table_path: str,
                         checkpoint: str, figure_path: str | None = None,
                         trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep ``table_path`` holding the current balance of every group.

    Groups start at their opening figure; each batch recomputes the groups of the accounts
    it changed. With ``figure_path``, the sum of positive balances is kept too, one version
    per batch, updated from the change of the touched groups only.
    """
    spark = tx_stream.sparkSession
    _use_rocksdb(spark)
    table = BucketedTable(spark, table_path, GROUP_KEYS, GROUP_SCHEMA, buckets)
    figure = VersionedTable(spark, figure_path, FIGURE_SCHEMA) if figure_path else None
    groups = materialize(groups, "groups")
    if not table.exists():
        start = groups.withColumn("current_balance", F.col("opening"))
        table.upsert(start)
        if figure is not None:
            figure.apply(-1, lambda _: _positive_sum(start))

    def sink(updates: DataFrame, epoch: int) -> None:
        new = materialize(_balance(groups, updates), "balances")
        if figure is not None and epoch not in figure.versions():
            # The figure moves by the change of the touched groups' positive balances; it is
            # derived from the table before this batch, so it is written first.
            cur, keys = table.read().alias("c"), new.select(*GROUP_KEYS).alias("k")
            old = cur.join(keys, [F.col(f"c.{k}").eqNullSafe(F.col(f"k.{k}"))
                                  for k in GROUP_KEYS], "left_semi")
            gained, lost = _positive_sum(new).first(), _positive_sum(old).first()

            def build(prev: DataFrame) -> DataFrame:
                before = prev.first()
                total = ((before["total"] or 0) + (gained["total"] or 0)
                         - (lost["total"] or 0))
                count = before["positives"] + gained["positives"] - lost["positives"]
                return spark.createDataFrame([(total, count)], FIGURE_SCHEMA)
            figure.apply(epoch, build)
        table.upsert(new)

    return (account_totals(tx_stream).writeStream.outputMode("update")
            .foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _positive_sum(balances: DataFrame) -> DataFrame:
    """One row: sum and count of strictly positive balances."""
    pos = F.col("current_balance") > 0
    return balances.agg(money(F.sum(F.when(pos, F.col("current_balance")))).alias("total"),
                        F.count_if(pos).alias("positives"))


def read_group_balances(spark: SparkSession, table_path: str) -> DataFrame:
    return BucketedTable(spark, table_path, GROUP_KEYS, GROUP_SCHEMA).read()


def read_figure(spark: SparkSession, figure_path: str) -> DataFrame:
    """The current total of positive balances: one row, NULL when none is positive."""
    f = VersionedTable(spark, figure_path, FIGURE_SCHEMA).read()
    return f.select(F.when(F.col("positives") > 0, F.col("total")).cast(MONEY)
                    .alias("total_institution_assets"))


# -- balances merged batch by batch ------------------------------------------------------------
BALANCE_SCHEMA = ("product string, account_guid string, opening decimal(38,2), rows bigint, "
                  "current_balance decimal(38,2)")


def merge_balance_batch(spark: SparkSession, path: str, checking: DataFrame, loans: DataFrame,
                        batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of transactions into the standing balances table at ``path``.

    Batches must come with increasing ids. Each applied batch is a new complete version; a
    batch already applied is skipped, so re-applying it after a stop changes nothing. Groups
    not yet in the table are inserted with their opening figure.
    """
    table = VersionedTable(spark, path, BALANCE_SCHEMA)
    groups = (product_rows(checking, loans).groupBy("product", "account_guid", "opening")
              .agg(F.count(F.lit(1)).alias("rows")))
    net = (batch.where(F.col("account_guid").isNotNull()).groupBy("account_guid")
           .agg(money(F.sum("transaction_amount")).alias("_net")))

    def build(prev: DataFrame) -> DataFrame:
        keys = ["product", "account_guid", "opening"]
        p, g = prev.alias("p"), groups.alias("g")
        cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
        base = g.join(p, cond, "left").select(
            *[F.col(f"g.{k}").alias(k) for k in keys], F.col("g.rows").alias("rows"),
            F.coalesce(F.col("p.current_balance"), F.col("g.opening")).alias("_before"))
        z = F.lit(0).cast(MONEY)
        return base.join(net, "account_guid", "left").select(
            *keys, "rows", money(F.col("_before") + F.col("rows") * F.coalesce("_net", z))
            .alias("current_balance"))

    return table.apply(batch_id, build)


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, BALANCE_SCHEMA).read()
