"""Growth from cumulative counters: poll-to-poll deltas, hourly growth, trailing growth.

Stars and forks are cumulative totals sampled at each poll.  Growth is the
difference to the repository's previous observation in ORD order.  One
repository can appear in nearly every poll, so nothing here windows over a
whole repository's raw rows: rows are windowed per (repo_id, hour slot), and
only one summary row per repository and slot crosses slot boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.functions.columns import hour_slot, utc_date_text
from starpulse.operators.keyed import distributed_row_number, with_previous
from starpulse.session import materialize
from starpulse.schemas import CHANGELOG_COLUMNS, HOURLY_COLUMNS


def hourly_slots(dedup: DataFrame) -> DataFrame:
    """Per repository and ingest hour slot: latest values and summed poll-to-poll deltas.

    The first observation of a repository has delta 0; a fork delta is 0 when
    either fork count is NULL; rows without stars are ignored.  Within a slot
    the deltas come from a window over (repo_id, hour_slot).  The first row of
    a slot is compared with the last row of the repository's previous slot,
    taken from a window over the slot summaries.  Per repository the star
    increments add up to its last minus first stars.
    """
    rows = dedup.filter(F.col("stars").isNotNull()).select(
        "repo_id", "repo_name", "language", "stars", "forks", "_insert_time", "record_id",
        hour_slot(F.col("_insert_time")).alias("hour_slot"),
    )
    ws = Window.partitionBy("repo_id", "hour_slot").orderBy("_insert_time", "record_id")
    rows = (
        rows.withColumn("_pos", F.row_number().over(ws))
        .withColumn("_prev_stars", F.lag("stars").over(ws))
        .withColumn("_prev_forks", F.lag("forks").over(ws))
        .withColumn("_is_last", F.lead(F.lit(1)).over(ws).isNull())
    )
    fork_step = F.when(
        F.col("forks").isNotNull() & F.col("_prev_forks").isNotNull(), F.col("forks") - F.col("_prev_forks")
    ).otherwise(F.lit(0))
    last = F.col("_is_last")
    slots = rows.groupBy("repo_id", "hour_slot").agg(
        F.sum(F.when(F.col("_pos") > 1, F.col("stars") - F.col("_prev_stars")).otherwise(F.lit(0))).alias("_inner_stars"),
        F.sum(F.when(F.col("_pos") > 1, fork_step).otherwise(F.lit(0))).alias("_inner_forks"),
        F.max(F.when(F.col("_pos") == 1, F.col("stars"))).alias("_first_stars"),
        F.max(F.when(F.col("_pos") == 1, F.col("forks"))).alias("_first_forks"),
        F.max(F.when(last, F.col("stars"))).alias("current_stars"),
        F.max(F.when(last, F.col("forks"))).alias("_last_forks"),
        F.max(F.when(last, F.col("repo_name"))).alias("repo_name"),
        F.max(F.when(last, F.col("language"))).alias("language"),
        F.max("_insert_time").alias("update_time"),
    )
    wr = Window.partitionBy("repo_id").orderBy("hour_slot")
    slots = (
        slots.withColumn("_has_prev", F.lag("hour_slot").over(wr).isNotNull())
        .withColumn("_prev_last_stars", F.lag("current_stars").over(wr))
        .withColumn("_prev_last_forks", F.lag("_last_forks").over(wr))
    )
    boundary_stars = F.when(F.col("_has_prev"), F.col("_first_stars") - F.col("_prev_last_stars")).otherwise(F.lit(0))
    boundary_forks = F.when(
        F.col("_has_prev") & F.col("_first_forks").isNotNull() & F.col("_prev_last_forks").isNotNull(),
        F.col("_first_forks") - F.col("_prev_last_forks"),
    ).otherwise(F.lit(0))
    return slots.select(
        "repo_id", "repo_name", "language", "hour_slot", "current_stars",
        (F.col("_inner_stars") + boundary_stars).cast("bigint").alias("stars_increment"),
        (F.col("_inner_forks") + boundary_forks).cast("bigint").alias("forks_increment"),
        "update_time",
    )


def _rank_by_window(slots: DataFrame, order: list) -> DataFrame:
    by_slot = Window.partitionBy("hour_slot").orderBy(*order)
    by_lang = Window.partitionBy("hour_slot", "language").orderBy(*order)
    return slots.select(
        "*",
        F.row_number().over(by_slot).cast("bigint").alias("rank_by_stars"),
        F.row_number().over(by_lang).cast("bigint").alias("rank_by_language"),
    )


def rank_in_slots(slots: DataFrame, max_slot_rows: int = 2_000_000, scratch: str | None = None) -> DataFrame:
    """Star ranks within each hour slot, overall and per language; ties by repo_id.

    A slot holds one row per repository seen in that hour, but a backfill can
    land every repository in one ingest hour.  The slot rows are written once
    to the shared lake folder and counted per slot: slots up to ``max_slot_rows`` are ranked with
    ordinary windows, larger ones with ``distributed_row_number``, which splits
    a slot across tasks.  The list of large slots has at most
    total rows / ``max_slot_rows`` entries.  Intermediate copies go under
    ``scratch`` when given.
    """
    pinned = materialize(slots, "hour_slots", scratch)
    big = [
        r[0]
        for r in pinned.groupBy("hour_slot").count().filter(F.col("count") > max_slot_rows).select("hour_slot").collect()
    ]
    order = [F.col("current_stars").desc_nulls_last(), F.col("repo_id").asc()]
    if not big:
        return _rank_by_window(pinned, order).select(*HOURLY_COLUMNS)
    small = _rank_by_window(pinned.filter(~F.col("hour_slot").isin(big)), order)
    large = pinned.filter(F.col("hour_slot").isin(big))
    large = distributed_row_number(large, order, ("hour_slot",), "rank_by_stars", scratch)
    large = distributed_row_number(large, order, ("hour_slot", "language"), "rank_by_language", scratch)
    return small.select(*HOURLY_COLUMNS).unionByName(large.select(*HOURLY_COLUMNS))


def hourly_growth(dedup: DataFrame) -> DataFrame:
    """Hourly growth with ranks: the corrected form of the hourly serving table."""
    return rank_in_slots(hourly_slots(dedup))


def stars_changelog(dedup: DataFrame) -> DataFrame:
    """One row per change of a repository's star count between consecutive observations.

    Rows without stars are ignored; of rows at the same instant only the one
    with the greatest record_id is used.  First sightings and unchanged polls
    emit nothing.  Per repository the deltas add up to last minus first stars.
    """
    rows = dedup.filter(F.col("stars").isNotNull()).select(
        "repo_id", "repo_name", "language", "stars", "_insert_time", "record_id",
        hour_slot(F.col("_insert_time")).alias("_slot"),
    )
    ws = Window.partitionBy("repo_id", "_slot").orderBy("_insert_time", "record_id")
    rows = rows.withColumn("_next_time", F.lead("_insert_time").over(ws)).filter(
        F.col("_next_time").isNull() | (F.col("_next_time") != F.col("_insert_time"))
    ).drop("_next_time")
    rows = with_previous(rows, ["repo_id"], "_slot", ["_insert_time", "record_id"], ["stars"])
    return _change_rows(rows, "prev_stars")


def _change_rows(rows: DataFrame, before: str) -> DataFrame:
    return rows.filter(F.col(before).isNotNull() & (F.col("stars") != F.col(before))).select(
        "repo_id", "repo_name", "language",
        F.col(before).alias("stars_before"),
        F.col("stars").alias("stars_after"),
        (F.col("stars") - F.col(before)).alias("stars_delta"),
        utc_date_text(F.col("_insert_time")).alias("snapshot_date"),
        F.col("_insert_time").alias("event_time"),
    ).select(*CHANGELOG_COLUMNS)


def observation_steps(dedup: DataFrame, scratch: str | None = None) -> DataFrame:
    """Every observation with stars beside what came before it, for ``slots_of_steps`` and ``changes_of_steps``.

    A job that needs both growth tables so shuffles the observations once, by
    repository and UTC day.  ``prev_stars`` and ``prev_forks`` come from the
    observation before, ``stars_before`` from the last one at an earlier
    instant.  What a day's first instant follows comes from a second window,
    over the first and last observations of the days.  Both are written once,
    under ``scratch`` when given.
    """
    rows = dedup.filter(F.col("stars").isNotNull()).select(
        "repo_id", "repo_name", "language", "stars", "forks", "_insert_time", "record_id",
        F.unix_date(F.to_date("_insert_time")).alias("_day"),
    )
    slot = hour_slot(F.col("_insert_time"))
    wd = Window.partitionBy("repo_id", "_day").orderBy("_insert_time", "record_id")
    next_time = F.lead("_insert_time").over(wd)
    rows = rows.select(
        "*", F.lag("stars").over(wd).alias("prev_stars"), F.lag("forks").over(wd).alias("prev_forks"),
        F.lag("_insert_time").over(wd).alias("_prev_time"), next_time.alias("_next_time"),
    )
    starts_instant = F.col("_prev_time").isNull() | (F.col("_prev_time") != F.col("_insert_time"))
    before = F.last(F.when(starts_instant, F.struct("prev_stars")), ignorenulls=True).over(wd)
    rows = materialize(rows.select(
        "repo_id", "repo_name", "language", "stars", "forks", "_insert_time", "_day", "prev_stars", "prev_forks",
        before["prev_stars"].alias("stars_before"),
        (F.col("_next_time").isNull() | (F.col("_next_time") != F.col("_insert_time"))).alias("ends_instant"),
        (F.col("_next_time").isNull() | (hour_slot(F.col("_next_time")) != slot)).alias("ends_slot"),
        F.col("_next_time").isNull().alias("_ends_day"),
    ), "day_steps", scratch)
    opens_day = F.col("stars_before").isNull()
    earlier = Window.partitionBy("repo_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    opening = rows.filter(opens_day | F.col("_ends_day")).withColumns({
        c: F.when(opens_day, F.col(c)) for c in ("repo_name", "language")
    }).withColumn(
        "_last", F.last(F.when(F.col("_ends_day"), F.struct("stars", "forks")), ignorenulls=True).over(earlier)
    ).filter(opens_day).withColumns({
        "stars_before": F.col("_last.stars"),
        "prev_forks": F.when(F.col("prev_stars").isNull(), F.col("_last.forks")).otherwise(F.col("prev_forks")),
        "prev_stars": F.coalesce("prev_stars", "_last.stars"),
    })
    opening = materialize(opening.select(*rows.columns), "day_openings", scratch)
    return rows.filter(~opens_day).unionByName(opening).drop("_day", "_ends_day")


def slots_of_steps(steps: DataFrame) -> DataFrame:
    """The rows of ``hourly_slots``, from ``observation_steps``."""
    last = F.col("ends_slot")
    return steps.groupBy("repo_id", hour_slot(F.col("_insert_time")).alias("hour_slot")).agg(
        F.max(F.when(last, F.col("repo_name"))).alias("repo_name"),
        F.max(F.when(last, F.col("language"))).alias("language"),
        F.max(F.when(last, F.col("stars"))).alias("current_stars"),
        F.sum(F.coalesce(F.col("stars") - F.col("prev_stars"), F.lit(0))).cast("bigint").alias("stars_increment"),
        F.sum(F.coalesce(F.col("forks") - F.col("prev_forks"), F.lit(0))).cast("bigint").alias("forks_increment"),
        F.max("_insert_time").alias("update_time"),
    ).select("repo_id", "repo_name", "language", "hour_slot", "current_stars", "stars_increment", "forks_increment", "update_time")


def changes_of_steps(steps: DataFrame) -> DataFrame:
    """The rows of ``stars_changelog``, from ``observation_steps``."""
    return _change_rows(steps.filter(F.col("ends_instant")), "stars_before")


def trailing_growth(dedup: DataFrame, horizons: dict[str, int] | None = None) -> DataFrame:
    """Fill the growth fields the crawler leaves at 0.

    ``daily_stars`` = stars minus the first stars of the repository's ingest day.
    ``stars_1d`` / ``stars_7d`` = stars minus the stars of the repository's
    latest row at or before t - 24 h / t - 7 d (0 without such a row).

    The log is read once: every row also becomes one probe per horizon, at its
    target time.  A window per (repo_id, UTC day) answers the probes that have a
    data row before them in their day, and the day's first row gives
    ``daily_stars``.  The other probes meet the last data row of each earlier
    day in a window per repository.  Those are the probes before a day's first
    poll, so a repository in every poll does not fill one task.  A final
    aggregate per record id puts each row's answers back together.
    """
    horizons = horizons or {"stars_1d": 24 * 3600, "stars_7d": 7 * 24 * 3600}
    rows = dedup.filter(F.col("stars").isNotNull()).select(
        "record_id", "repo_id", "stars", F.unix_micros("_insert_time").alias("_seen"))
    back = {"": 0, **horizons}
    probes = F.explode(F.array(*[
        F.struct(F.lit(name).alias("_horizon"), F.lit(seconds * 1_000_000).cast("bigint").alias("_back")) for name, seconds in back.items()]))
    both = rows.select("*", probes.alias("_probe")).select(
        "repo_id", F.col("record_id").alias("_for"), F.col("_probe._horizon").alias("_horizon"),
        (F.col("_seen") - F.col("_probe._back")).alias("_t"),
        F.when(F.col("_probe._horizon") == "", F.col("stars")).alias("stars"),
        F.when(F.col("_probe._horizon") == "", F.col("record_id")).alias("record_id"),
    ).withColumn("_day", F.floor(F.col("_t") / 86_400_000_000))
    is_data = F.col("_horizon") == ""
    # At one instant data rows come before probes.
    order = ["_t", F.col("record_id").asc_nulls_last()]
    ordered = Window.partitionBy("repo_id", "_day").orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("_t", "record_id")
    both = both.select(
        "*",
        F.last("stars", ignorenulls=True).over(running).alias("_in_day"),
        F.first("stars", ignorenulls=True).over(whole).alias("_day_first"),
        (is_data & (place == F.max(F.when(is_data, place)).over(whole))).alias("_ends_day"),
    ).withColumn("_inner_day", F.when(F.col("_in_day").isNotNull() & ~F.coalesce("_ends_day", F.lit(False)), F.col("_day")))
    across = Window.partitionBy("repo_id", "_inner_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = both.select(
        "_for", "_horizon", "repo_id", "_t", "stars",
        F.when(is_data, F.col("stars") - F.col("_day_first")).alias("_daily"),
        F.coalesce(F.col("_in_day"), F.last("stars", ignorenulls=True).over(across)).alias("_then"),
    )
    per_row = answered.groupBy(F.col("_for").alias("record_id")).agg(
        F.max(F.when(is_data, F.col("repo_id"))).alias("repo_id"),
        F.max(F.when(is_data, F.col("_t"))).alias("_t"),
        F.max(F.when(is_data, F.col("stars"))).alias("stars"),
        F.max(F.when(is_data, F.col("_daily"))).alias("daily_stars"),
        *[F.max(F.when(F.col("_horizon") == name, F.col("_then"))).alias("_then_" + name) for name in horizons],
    )
    return per_row.select(
        "record_id", "repo_id", F.timestamp_micros("_t").alias("_insert_time"), "stars",
        F.col("daily_stars").cast("bigint").alias("daily_stars"),
        *[F.coalesce(F.col("stars") - F.col("_then_" + name), F.lit(0)).cast("bigint").alias(name) for name in horizons],
    )
