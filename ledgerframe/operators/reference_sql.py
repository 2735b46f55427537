"""DuckDB statements of what the ledger operators return, over views named like the tables.

The test suite compares the DataFrame operators with them.
"""


def _holdings(table: str, opening: str) -> str:
    """Common table expressions ending in ``standing``: the balance of every owned holding."""
    return f"""
WITH moved(guid, amount) AS (
  FROM transactions SELECT account_guid, sum(transaction_amount) GROUP BY ALL),
holding AS (
  SELECT person, held.guid, held.opened, count(*) AS copies
  FROM (SELECT account_guid AS guid, {opening} AS opened FROM {table}) held,
       (SELECT account_guid AS guid, member_guid AS owner FROM accounts) title,
       (SELECT member_guid AS owner,
               {{'id': member_guid, 'first': first_name, 'last': last_name}} AS person FROM members) owners
  WHERE title.guid = held.guid AND owners.owner = title.owner
  GROUP BY ALL),
standing AS (
  SELECT person['first'] AS first_name, person['last'] AS last_name,
         CAST(opened + copies * ifnull(amount, 0) AS DECIMAL(38,2)) AS balance
  FROM holding LEFT JOIN moved USING (guid))
"""


OVERDRAWN_CHECKING_SQL = _holdings("checking", "starting_balance") + """
FROM standing SELECT first_name, last_name, balance AS current_balance
WHERE balance < 0
ORDER BY 3, 2 NULLS LAST, 1 NULLS LAST
"""

OVERPAID_LOANS_SQL = _holdings("loans", "starting_debt") + """
FROM standing SELECT first_name, last_name, CAST(0 - balance AS DECIMAL(38,2)) AS overpaid_amount
WHERE balance < 0
ORDER BY 3 DESC, 2 NULLS LAST, 1 NULLS LAST
"""

_DEBTS = """
WITH debt AS (
  SELECT account_guid, starting_debt, count(*) AS copies FROM loans GROUP BY ALL),
owed AS (
  SELECT account_guid, starting_debt, CAST(starting_debt + copies * ifnull(
           (SELECT sum(transaction_amount) FROM transactions t WHERE t.account_guid = debt.account_guid),
           0) AS DECIMAL(38,2)) AS current_balance
  FROM debt)
"""

OUTSTANDING_LOANS_SQL = _DEBTS + "FROM owed WHERE current_balance > 0"

TOTAL_ASSETS_SQL = _DEBTS + """
SELECT CAST(sum(current_balance) FILTER (current_balance > 0) AS DECIMAL(38,2))
         AS total_institution_assets FROM owed
"""

PRODUCTS_CTE = """
WITH products AS (
  SELECT 'checking' AS product, account_guid, CAST(starting_balance AS DECIMAL(38,2)) AS opening
  FROM checking
  UNION ALL
  SELECT 'loan' AS product, account_guid, CAST(starting_debt AS DECIMAL(38,2)) AS opening
  FROM loans),
balances AS (
  SELECT p.product, p.account_guid, p.opening,
         CAST(p.opening + COALESCE(SUM(t.transaction_amount), 0) AS DECIMAL(38,2))
           AS current_balance
  FROM products p LEFT JOIN transactions t ON p.account_guid = t.account_guid
  GROUP BY p.product, p.account_guid, p.opening),
group_rows AS (
  SELECT product, account_guid, opening, COUNT(*) AS rows
  FROM products GROUP BY product, account_guid, opening)
"""

ACCOUNT_BALANCES_SQL = PRODUCTS_CTE + """
SELECT b.product, b.account_guid, b.opening, g.rows, b.current_balance
FROM balances b JOIN group_rows g
  ON b.product = g.product AND b.account_guid IS NOT DISTINCT FROM g.account_guid
 AND b.opening IS NOT DISTINCT FROM g.opening
"""

NEGATIVE_BALANCES_SQL = PRODUCTS_CTE + """
SELECT product, account_guid, opening, current_balance FROM balances WHERE current_balance < 0
"""

FORMAT_CURRENCY_SQL = PRODUCTS_CTE + """
SELECT product, account_guid, opening, current_balance,
       '$' || format('{:,.2f}', COALESCE(current_balance, 0)) AS text
FROM balances
"""

TOTAL_BALANCE_SQL = """
WITH b AS (
  SELECT CAST(c.starting_balance + COALESCE(SUM(t.transaction_amount), 0) AS DECIMAL(38,2))
           AS balance
  FROM checking c LEFT JOIN transactions t ON c.account_guid = t.account_guid
  GROUP BY c.account_guid, c.starting_balance)
SELECT CAST(SUM(balance) AS DECIMAL(38,2)) AS total_balance, COUNT(balance) AS balance_count
FROM b
"""

MEMBER_ACCOUNTS_SQL = """
SELECT m.member_guid, m.first_name, m.last_name, m.dob, a.account_guid, a.creation_date
FROM members m JOIN accounts a ON m.member_guid = a.member_guid
"""

OWNED_PRODUCTS_SQL = """
SELECT m.member_guid, m.first_name, m.last_name, a.account_guid, 'checking' AS product,
       CAST(c.starting_balance AS DECIMAL(38,2)) AS opening
FROM members m JOIN accounts a ON m.member_guid = a.member_guid
JOIN checking c ON a.account_guid = c.account_guid
UNION ALL
SELECT m.member_guid, m.first_name, m.last_name, a.account_guid, 'loan' AS product,
       CAST(l.starting_debt AS DECIMAL(38,2)) AS opening
FROM members m JOIN accounts a ON m.member_guid = a.member_guid
JOIN loans l ON a.account_guid = l.account_guid
"""

ACCOUNT_ACTIVITY_SQL = """
WITH products AS (
  SELECT 'checking' AS product, account_guid, CAST(starting_balance AS DECIMAL(38,2)) AS opening
  FROM checking
  UNION ALL
  SELECT 'loan', account_guid, CAST(starting_debt AS DECIMAL(38,2)) FROM loans)
SELECT p.product, p.account_guid, p.opening, t.transaction_amount, t.post_date
FROM products p LEFT JOIN transactions t ON p.account_guid = t.account_guid
"""

MONEY_ARITHMETIC_SQL = """
WITH g AS (
  SELECT l.account_guid, l.starting_debt,
         CAST(SUM(t.transaction_amount) AS DECIMAL(38,2)) AS net
  FROM loans l LEFT JOIN transactions t ON l.account_guid = t.account_guid
  GROUP BY l.account_guid, l.starting_debt)
SELECT account_guid, starting_debt, net,
       CAST(starting_debt + COALESCE(net, 0) AS DECIMAL(38,2)) AS balance,
       CAST(-(starting_debt + COALESCE(net, 0)) AS DECIMAL(38,2)) AS negated
FROM g
"""

REPORT_LINES_SQL = _holdings("checking", "starting_balance") + """
SELECT first_name, last_name, balance AS current_balance,
       concat(first_name, repeat(' ', greatest(15 - length(ifnull(first_name, '')), 0)), ' ',
              last_name, repeat(' ', greatest(15 - length(ifnull(last_name, '')), 0)), ' ',
              '$', format('{:,.2f}', balance)) AS line
FROM standing WHERE balance < 0
"""

REPORT_ORDER_SQL = _holdings("checking", "starting_balance") + """
SELECT first_name, last_name, balance AS current_balance, rank() OVER sorted AS position
FROM standing WHERE balance IS NOT NULL
WINDOW sorted AS (ORDER BY balance, last_name NULLS LAST, first_name NULLS LAST)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT account_guid, COUNT(*) AS rows, CAST(SUM(transaction_amount) AS DECIMAL(38,2)) AS amount_sum
FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM checking c WHERE c.account_guid = t.account_guid)
  AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.account_guid = t.account_guid)
GROUP BY account_guid
"""

OWNERLESS_ACCOUNTS_SQL = """
WITH products AS (
  SELECT DISTINCT 'checking' AS product, account_guid,
         CAST(starting_balance AS DECIMAL(38,2)) AS opening FROM checking
  UNION
  SELECT DISTINCT 'loan', account_guid, CAST(starting_debt AS DECIMAL(38,2)) FROM loans)
SELECT product, account_guid, opening,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.account_guid = p.account_guid)
            THEN 'no_member' ELSE 'no_account' END AS reason
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM accounts a JOIN members m ON a.member_guid = m.member_guid
                  WHERE a.account_guid = p.account_guid)
"""

REPEATED_KEYS_SQL = """
SELECT 'members' AS table_name, member_guid AS guid, COUNT(*) AS rows,
       COUNT(DISTINCT (member_guid, first_name, last_name, dob)) AS distinct_rows
FROM members GROUP BY member_guid HAVING COUNT(*) > 1
UNION ALL
SELECT 'accounts', account_guid, COUNT(*),
       COUNT(DISTINCT (account_guid, member_guid, creation_date))
FROM accounts GROUP BY account_guid HAVING COUNT(*) > 1
UNION ALL
SELECT 'checking', account_guid, COUNT(*), COUNT(DISTINCT (account_guid, starting_balance))
FROM checking GROUP BY account_guid HAVING COUNT(*) > 1
UNION ALL
SELECT 'loans', account_guid, COUNT(*), COUNT(DISTINCT (account_guid, starting_debt))
FROM loans GROUP BY account_guid HAVING COUNT(*) > 1
"""

CONFLICTING_OPENINGS_SQL = """
SELECT 'checking' AS product, account_guid,
       list_sort(list_distinct(list(CAST(starting_balance AS DECIMAL(38,2))))) AS openings,
       COUNT(*) AS rows
FROM checking GROUP BY account_guid HAVING COUNT(DISTINCT starting_balance) >= 2
UNION ALL
SELECT 'loan', account_guid,
       list_sort(list_distinct(list(CAST(starting_debt AS DECIMAL(38,2))))), COUNT(*)
FROM loans GROUP BY account_guid HAVING COUNT(DISTINCT starting_debt) >= 2
"""

PRODUCT_OVERLAP_SQL = """
SELECT c.account_guid, c.n AS checking_rows, l.n AS loan_rows
FROM (SELECT account_guid, COUNT(*) AS n FROM checking WHERE account_guid IS NOT NULL
      GROUP BY account_guid) c
JOIN (SELECT account_guid, COUNT(*) AS n FROM loans WHERE account_guid IS NOT NULL
      GROUP BY account_guid) l ON c.account_guid = l.account_guid
"""
