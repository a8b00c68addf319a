"""Fragments of the SQL restatements that the queries' own tests run on DuckDB.

They restate each board rule in plain SQL over the stored tables, so a test
can check a Spark plan against an independent formulation.
"""


def ratio_sql(cur: str, prev: str) -> str:
    """The board's change ratio: double division, 15 significant digits,
    then 2 decimals."""
    r = f"((CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE)) / CAST({prev} AS DOUBLE))"
    text = f"printf('%.15g', {r})"
    exact = f"COALESCE(TRY_CAST({text} AS DECIMAL(38,18)), TRY_CAST({text} AS DECIMAL(38,2)))"
    return (
        f"CASE WHEN {cur} IS NULL THEN NULL "
        f"WHEN {prev} IS NULL THEN CAST(0 AS DECIMAL(38,2)) "
        f"WHEN {prev} = 0 THEN NULL "
        f"ELSE CAST(round({exact}, 2) AS DECIMAL(38,2)) END"
    )


def latest_board_sql(where: str = "TRUE", extra: str = "") -> str:
    return f"""
WITH ranked AS (
  SELECT code, type, last_update, price,
         row_number() OVER (PARTITION BY code, type ORDER BY last_update DESC) AS rn
  FROM quote_ticks WHERE {where}),
cur AS (SELECT * FROM ranked WHERE rn = 1),
prev AS (SELECT * FROM ranked WHERE rn = 2)
SELECT c.code, c.type{extra},
       CAST(c.price + COALESCE(e.value, 0) AS DECIMAL(21,8)) AS final_price,
       c.last_update,
       {ratio_sql('c.price', 'p.price')} AS change_percentage
FROM cur c
LEFT JOIN prev p ON p.code = c.code AND p.type = c.type
LEFT JOIN excess e ON e.code = c.code AND e.type = c.type
"""


def section_sql(code: str = "code") -> str:
    return (
        f"CASE WHEN suffix({code}, 'IRR') THEN 'assets' "
        f"WHEN suffix({code}, 'AYAR') THEN 'gold' ELSE 'parity' END"
    )


def slug_sql(code: str = "code") -> str:
    return f"CASE WHEN suffix({code}, 'IRR') THEN lower(left({code}, length({code}) - 3)) END"
