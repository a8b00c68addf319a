"""Table mutations as functions from the current table to the next one.

Plain Parquet has no UPDATE, DELETE or MERGE, so each mutation returns the
next state as a DataFrame and the caller writes it (see ``sources.tables``).
Arrival order is always explicit: ``dropDuplicates`` would keep an arbitrary
row where the rules say first or last write wins.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.expressions import ALIAS_CODE, ALIAS_SOURCE
from tickboard.operators.sizing import materialize, sized_broadcast

KEY = ["code", "type", "last_update"]


def instant(micros: int) -> Column:
    """A constant timestamp.  Comparing the bare column with it, not a function
    of the column, lets the filter reach the Parquet scan."""
    return F.timestamp_micros(F.lit(micros))


def first_offers(offered: DataFrame, order=("file_name", "pos"), keep=("price",)) -> DataFrame:
    """One row per key: its first offer in arrival order (first write wins)."""
    first = F.min_by(F.struct(*keep), F.struct(*order))
    return offered.groupBy(*KEY).agg(first.alias("f")).select(*KEY, "f.*")


def existing_keys(ticks: DataFrame, keys: DataFrame, extra=()) -> DataFrame:
    """The keys of ``keys`` already stored in ``ticks`` (with the ``extra``
    columns of their stored rows).

    ``keys`` is broadcast when its size is under the bound, so the history is
    only scanned, not shuffled; a time-range filter lets Parquet skip row
    groups outside the batch's times."""
    micros = F.unix_micros("last_update")
    bounds = keys.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    scoped = ticks.select(*KEY, *extra)
    if bounds["lo"] is not None:
        scoped = scoped.where(F.col("last_update").between(instant(bounds["lo"]), instant(bounds["hi"])))
    return scoped.join(sized_broadcast(keys), KEY, "left_semi")


def insert_ignore(ticks: DataFrame, offered: DataFrame, order=("file_name", "pos")) -> DataFrame:
    """Insert offered ticks whose key is not stored yet; the stored row wins
    over any offer, and the first offer wins among offers.

    The new ticks are written out, so that whatever reads the result, however often,
    doesn't look their keys up in the history again."""
    new = materialize(first_offers(offered, order))
    fresh = materialize(new.join(existing_keys(ticks, new.select(*KEY)), KEY, "left_anti"))
    return ticks.select(*KEY, "price").unionByName(fresh)


def mirror_alias(ticks: DataFrame, alias: str = ALIAS_CODE, source: str = ALIAS_SOURCE, apart=()) -> DataFrame:
    """Every ``alias`` row takes the price of the ``source`` row of the same
    type and time, null included; rows without such a source keep theirs.

    Only the two codes' rows are shuffled, by (type, time); the rest of the
    history passes through untouched. Rows that differ in the columns ``apart``
    belong to different histories."""
    pair = F.col("code").isin(alias, source)
    rest = ticks.where(F.col("code").isNull() | ~pair)
    return rest.unionByName(_alias_prices(ticks.where(pair), alias, source, apart))


def _alias_prices(involved: DataFrame, alias: str = ALIAS_CODE, source: str = ALIAS_SOURCE, apart=()) -> DataFrame:
    src = F.max(F.when(F.col("code") == source, F.struct("price"))).over(
        Window.partitionBy("type", "last_update", *apart)
    )
    return involved.withColumn(
        "price",
        F.when((F.col("code") == alias) & src.isNotNull(), src.getField("price")).otherwise(
            F.col("price")
        ),
    )


def mirror_sell_to_buy(ticks: DataFrame, apart=()) -> DataFrame:
    """Every buy row takes the price of the sell row of the same code and
    time, null included; buys without a sell keep theirs.  The groups are
    (code, time): at most one row per side, so no group is large."""
    sell = F.max(F.when(F.col("type") == "sell", F.struct("price"))).over(
        Window.partitionBy("code", "last_update", *apart)
    )
    return ticks.withColumn(
        "price",
        F.when((F.col("type") == "buy") & sell.isNotNull(), sell.getField("price")).otherwise(
            F.col("price")
        ),
    )


def repair_mirrors(ticks: DataFrame) -> DataFrame:
    """Both mirror rules in order: alias first, then sell to buy."""
    return mirror_sell_to_buy(mirror_alias(ticks))


def settle_mirrors(ticks: DataFrame, apart=()) -> DataFrame:
    """Both mirror rules until neither changes a price.

    An alias buy without a sell of its own copies the source's buy price, which
    itself may come from the source's sell: that one is mirrored first. So the
    result does not depend on how often or in which steps it is computed.

    Ticks tie only others of their time, of the same code or of the alias and its
    source, so one window over these small groups does it all. Ticks that are
    already dealt out by columns of ``apart`` are not shuffled again."""
    alias, sell = F.col("code") == ALIAS_CODE, F.col("type").eqNullSafe("sell")
    family = F.when(alias, ALIAS_SOURCE).otherwise(F.col("code"))
    # The alias copies a type that is no side from the same type alone.
    other = F.when(~F.coalesce(F.col("type").isin("buy", "sell"), F.lit(False)), F.struct("type"))
    group = Window.partitionBy(*apart, family, "last_update", other)
    price_of = lambda rows: F.max(F.when(rows, F.struct("price"))).over(group)
    sold = price_of(sell & ~alias)
    alias_sold, source = price_of(sell & alias), price_of(~sell & (F.col("code") == ALIAS_SOURCE))
    tied = F.when(alias & ~sell, F.when(alias_sold.isNotNull() | source.isNotNull(), F.coalesce(sold, alias_sold, source)))
    tied = tied.when(alias | (F.col("type") == "buy"), sold)
    settled = ticks.withColumn("_tied", tied)
    price = F.when(F.col("_tied").isNotNull(), F.col("_tied.price")).otherwise(F.col("price"))
    return settled.withColumn("price", price).drop("_tied")


def mirror_audit(ticks: DataFrame) -> DataFrame:
    """Rows whose stored price the mirror rules would change (null-safe)."""
    repaired = repair_mirrors(ticks.withColumn("old_price", F.col("price")))
    return repaired.where(~F.col("old_price").eqNullSafe(F.col("price"))).select(
        "code", "type", "last_update", "old_price", F.col("price").alias("new_price")
    )


def delete_by_keys(table: DataFrame, doomed: DataFrame, keys=KEY) -> DataFrame:
    """The table without the rows whose key is in ``doomed``.  A small key
    set is broadcast after its row count; a large one is joined by shuffle."""
    return table.join(sized_broadcast(doomed.select(*keys).distinct()), list(keys), "left_anti")


def upsert_last_wins(table: DataFrame, updates: DataFrame, keys, order) -> DataFrame:
    """Insert or replace rows by ``keys``; among updates of a key the last in
    ``order`` wins.  Rows of ``table`` no update names stay unchanged."""
    value_cols = [c for c in table.columns if c not in keys]
    last = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("v")
    ).select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])
    kept = table.join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(last)


# ------------------------------------------------------------- retention


def keep_count(n: int, fraction) -> int:
    """floor(n * fraction), computed in decimal."""
    return int((Decimal(n) * Decimal(str(fraction))).to_integral_value(rounding=ROUND_FLOOR))


def _cut(hist: list[tuple], k: int):
    """Walk a newest-first histogram of (value, count) until ``k`` rows are
    covered; return the boundary value and how many of its rows to keep."""
    covered = 0
    for value, count in hist:
        if covered + count >= k:
            return value, k - covered
        covered += count
    return None, 0


def _code_at(rows: DataFrame, k: int) -> tuple[str, int]:
    """The code of the ``k``-th row in code order, and how many of that code's
    rows are among the first ``k``.

    It is found a few letters at a time, so each step collects a count per
    beginning, never a list of all codes."""
    prefix, step = "", 3
    while True:
        letters = F.substring("code", len(prefix) + 1, step).alias("letters")
        counts = rows.where(F.col("code").startswith(prefix)).groupBy(letters).count().orderBy("letters").collect()
        found, k = _cut([(r["letters"], r["count"]) for r in counts], k)
        prefix += found
        if len(found) < step:
            return prefix, k


def newest_cut(ticks: DataFrame, fraction=0.1) -> tuple[date | None, Column]:
    """A filter that keeps exactly floor(n * fraction) rows, and the earliest
    UTC day on which it keeps any: the first rows in the order ``last_update``
    descending, ``code``, ``type`` ascending.

    The cutoff is found from histograms, never from a global row number:
    rows per UTC day, then per time within the boundary day, then per beginning
    of the boundary code, then that code's sides.
    """
    time = F.col("last_update")
    days = ticks.groupBy(F.to_date(time).alias("d")).count().orderBy(F.col("d").desc()).collect()
    k = keep_count(sum(r["count"] for r in days), fraction)
    if k == 0:
        return None, F.lit(False)
    day_hist = [(r["d"], r["count"]) for r in days]
    d_cut, k_day = _cut(day_hist, k)
    from_day = time >= F.lit(d_cut).cast("timestamp")
    if k_day == dict(day_hist)[d_cut]:
        return d_cut, from_day
    on_day = from_day & (time < F.lit(d_cut + timedelta(days=1)).cast("timestamp"))
    times = (
        ticks.where(on_day).groupBy(F.unix_micros(time).alias("t")).count()
        .orderBy(F.col("t").desc()).collect()
    )
    time_hist = [(r["t"], r["count"]) for r in times]
    t_cut, k_time = _cut(time_hist, k_day)
    if k_time == dict(time_hist)[t_cut]:
        return d_cut, time >= instant(t_cut)
    at_time = ticks.where(time == instant(t_cut))
    c_cut, k_code = _code_at(at_time, k_time)
    code = F.col("code")
    sides = [r["type"] for r in at_time.where(code == F.lit(c_cut)).select("type").orderBy("type").limit(k_code).collect()]
    first = (code < F.lit(c_cut)) | ((code == F.lit(c_cut)) & F.col("type").isin(*sides))
    return d_cut, (time >= instant(t_cut)) & ((time > instant(t_cut)) | first)


def newest_rows(ticks: DataFrame, fraction=0.1) -> DataFrame:
    """The newest floor(n * fraction) rows: one filter over the table (see
    :func:`newest_cut`), with no shuffle of the ticks themselves."""
    return ticks.where(newest_cut(ticks, fraction)[1])


def newest_rows_approx(ticks: DataFrame, fraction=0.1, accuracy: int = 100_000) -> DataFrame:
    """About the newest ``fraction`` of rows, never splitting a time.

    An approximate percentile of the times (one pass of mergeable sketches)
    names the time at the boundary.  Its rows stay or go together, whichever
    comes closer to floor(n * fraction)."""
    time = F.col("last_update")
    q = ticks.agg(F.percentile_approx(F.unix_micros(time), 1 - float(fraction), accuracy)).first()[0]
    if q is None:
        return ticks.limit(0)
    cut = instant(q)
    n, newer, since = ticks.agg(F.count("*"), F.count_if(time > cut), F.count_if(time >= cut)).first()
    goal = keep_count(n, fraction)
    return ticks.where(time > cut if goal - newer <= since - goal else time >= cut)
