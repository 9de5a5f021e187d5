"""Further analyses of the stored school and course tables.

Each function takes stored tables as DataFrames and returns a lazy result.
Means are exact decimal means rounded half away from zero unless a report
asks for unrounded values. Per-group rankings use windows whose partitions
hold one row per group member that is already aggregated (states, areas,
institutions), never raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.labels import (
    CATEGORY_PREFIXES,
    QUALITY_BANDS,
    QUALITY_DEFAULT,
    TREND_LABELS,
    band,
    exact_change,
    exact_mean,
    exact_value,
    mean_double,
    mean_rounded,
    round_exact,
    round_half_up,
    trend,
)
from panelstats.functions.parsing import canonical_code
from panelstats.operators.joins import checked_dictionary, join_null_safe
from panelstats.operators.stats import exact_median, pivot_mean, rank_within, top_k
from panelstats.plans.loads import LOADS_SQL
from panelstats.plans.reports import (
    STATE_NAMES_SQL,
    _state_name,
    _sql_band,
    _sql_category,
    _sql_change,
    _sql_trend,
    _sql_year_means,
    institution_category,
    state_trend,
    sql_rmean,
    sql_round,
)
from panelstats.sources.tables import SCHOOL_YEARS

COURSE_YEARS = (2021, 2022, 2023)
LATEST_SCHOOL_YEAR = SCHOOL_YEARS[-1]
# Stored network spellings reported side by side, with their column names.
NETWORK_COLUMNS = (
    ("Municipal", "municipal_mean"),
    ("Estadual", "state_mean"),
    ("Federal", "federal_mean"),
    ("Pública", "public_mean"),
)


def _scored(df: DataFrame) -> DataFrame:
    return df.where(F.col("score").isNotNull())


def _count() -> F.Column:
    return F.count(F.lit(1))


def _count_with_null(c: str) -> F.Column:
    """Distinct values of a column, counting NULL as one more value."""
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def _rounded_sum_ratio(num: str, den: str, digits: int) -> F.Column:
    """num / den of two integer columns, rounded half away from zero.

    Integer arithmetic keeps the rounding exact; a decimal division would
    round once at its own scale and again at ``digits``.
    """
    p = 10**digits
    q = F.expr(f"(abs({num}) * {2 * p} + abs({den})) div (2 * abs({den}))")
    sign = F.signum(F.col(num)) * F.signum(F.col(den))
    return F.when(F.col(den) != 0, (sign * q).cast("double") / F.lit(p))


# ------------------------------------------------------------- school tables


def state_ranking_by_year(school_years: DataFrame) -> DataFrame:
    """Score statistics for every state and assessment year."""
    return _scored(school_years).groupBy("state_code", "year").agg(
        mean_rounded("score").alias("mean_score"),
        F.count_distinct("school_id").alias("schools"),
        round_half_up(F.min("score")).alias("min_score"),
        round_half_up(F.max("score")).alias("max_score"),
        round_half_up(exact_median("score")).alias("median_score"),
    )


def municipality_ranking(school_years: DataFrame, min_rows: int = 30, k: int = 20) -> DataFrame:
    """Best municipalities by mean score among those with enough rows."""
    stats = (
        _scored(school_years)
        .groupBy("state_code", "municipality")
        .agg(
            _count().alias("rows"),
            F.count_distinct("school_id").alias("schools"),
            exact_mean("score").alias("_mean"),
        )
        .where(F.col("rows") >= min_rows)
    )
    return top_k(stats, [F.col("_mean").desc(), F.col("state_code"), F.col("municipality")], k).select(
        "state_code", "municipality", "rows", "schools", round_exact("_mean").alias("mean_score")
    )


def network_comparison(school_years: DataFrame) -> DataFrame:
    """Score and test means per school network and year."""
    return school_years.groupBy("network", "year").agg(
        _count().alias("school_years"),
        F.count("score").alias("scored"),
        mean_rounded("score").alias("mean_score"),
        mean_rounded("math_score").alias("mean_math"),
        mean_rounded("language_score").alias("mean_language"),
    )


def school_year_coverage(school_years: DataFrame) -> DataFrame:
    """Per year: stored rows, scored rows, complete rows and reach."""
    complete = (
        F.col("score").isNotNull()
        & F.col("math_score").isNotNull()
        & F.col("language_score").isNotNull()
        & F.col("standard_score").isNotNull()
    )
    return school_years.groupBy("year").agg(
        _count().alias("rows"),
        F.count("score").alias("scored"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.count_distinct("state_code").alias("states"),
        F.count_distinct(F.struct("state_code", "municipality")).alias("municipalities"),
    )


def school_improvement_leaders(school_years: DataFrame, k: int = 50) -> DataFrame:
    """Schools whose score rose most between the first and last year."""
    first, last = SCHOOL_YEARS[0], SCHOOL_YEARS[-1]
    a = _scored(school_years).where(F.col("year") == first).select(
        "school_id", F.col("score").alias("score_2017")
    )
    b = _scored(school_years).where(F.col("year") == last).select(
        "school_id", "school_name", "state_code", "municipality", F.col("score").alias("score_2023")
    )
    both = b.join(a, "school_id")
    change = exact_change(exact_value("score_2017"), exact_value("score_2023"))
    both = both.withColumn("_change", change)
    return top_k(both, [F.col("_change").desc(), F.col("school_id")], k).select(
        "school_id",
        "school_name",
        "state_code",
        "municipality",
        "score_2017",
        "score_2023",
        round_exact("_change").alias("change"),
    )


def test_score_by_band(school_years: DataFrame) -> DataFrame:
    """Test means per year and quality band of each row's own score."""
    return (
        _scored(school_years)
        .withColumn("band", band("score", QUALITY_BANDS, QUALITY_DEFAULT))
        .groupBy("year", "band")
        .agg(
            _count().alias("rows"),
            mean_rounded("math_score").alias("mean_math"),
            mean_rounded("language_score").alias("mean_language"),
            mean_rounded("standard_score").alias("mean_standard"),
        )
    )


def network_state_pivot(school_years: DataFrame, year: int = LATEST_SCHOOL_YEAR) -> DataFrame:
    """Mean score per state with one column per school network, one year."""
    rows = _scored(school_years).where(F.col("year") == year)
    return rows.groupBy("state_code").agg(
        _count().alias("rows"),
        *pivot_mean("network", [n for n, _ in NETWORK_COLUMNS], "score", [c for _, c in NETWORK_COLUMNS]),
    ).select(
        "state_code", "rows", *[round_exact(c).alias(c) for _, c in NETWORK_COLUMNS]
    )


def school_rank_in_municipality(school_years: DataFrame, year: int = LATEST_SCHOOL_YEAR) -> DataFrame:
    """Rank of every school in its place by its score (ties share a rank).

    The rank is 1 plus the number of schools in the place with a higher
    score. It is computed on the distinct scores of each place: a grouped
    count per (place, score), a running sum over those few values, and an
    equi-join back to the schools. No window ever holds a place's rows.
    """
    rows = _scored(school_years).where(F.col("year") == year)
    place = ["state_code", "municipality"]
    per_score = rows.groupBy(*place, "score").agg(_count().alias("_n"))
    w = Window.partitionBy(*place).orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = per_score.select(
        *place,
        "score",
        (F.sum("_n").over(w) - F.col("_n") + 1).cast("int").alias("rank"),
        F.sum("_n").over(Window.partitionBy(*place)).alias("schools"),
    )
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in place] + [F.col("r.score") == F.col("s.score")]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    return rows.alias("s").join(ranked.alias("r"), cond).select(
        "s.school_id",
        "s.school_name",
        "s.state_code",
        "s.municipality",
        "s.score",
        "r.rank",
        F.col("r.schools").cast("bigint").alias("schools"),
    )


def school_attribute_changes(school_years: DataFrame) -> DataFrame:
    """Schools whose stored name, network or place changes across years.

    Most schools never change. They are left out before the distinct values are counted,
    which takes several copies of each row.
    """
    school = Window.partitionBy("school_id")
    variant = F.struct("school_name", "network", "state_code", "municipality")
    changes = ~F.min(variant).over(school).eqNullSafe(F.max(variant).over(school))
    return (
        school_years.withColumn("_changes", changes).where("_changes").groupBy("school_id")
        .agg(
            F.count_distinct("year").alias("years"),
            F.count_distinct(F.struct("school_name", "network", "state_code", "municipality")).alias(
                "variants"
            ),
            _count_with_null("school_name").alias("names"),
            _count_with_null("network").alias("networks"),
            F.count_distinct(F.struct("state_code", "municipality")).alias("places"),
        )
        .where(F.col("variants") > 1)
    )


def municipality_trend(school_years: DataFrame, years=SCHOOL_YEARS) -> DataFrame:
    """Mean score per municipality and year, with change and direction."""
    first, last = years[0], years[-1]
    means = (
        _scored(school_years)
        .groupBy("state_code", "municipality")
        .agg(*pivot_mean("year", years, "score", [f"_m{y}" for y in years]))
        .where(F.col(f"_m{first}").isNotNull() & F.col(f"_m{last}").isNotNull())
    )
    return means.select(
        "state_code",
        "municipality",
        *[round_exact(f"_m{y}").alias(f"mean_{y}") for y in years],
        round_exact(exact_change(f"_m{first}", f"_m{last}")).alias("change"),
        trend(f"_m{first}", f"_m{last}", TREND_LABELS).alias("trend"),
    )


def school_score_volatility(school_years: DataFrame, min_years: int = 2) -> DataFrame:
    """How much each school's score swings across assessment years, against
    the typical swing of its network.

    Schools scored in at least ``min_years`` years get the sample standard
    deviation of their scores (``score_spread``); ``network_spread`` is the
    mean spread of schools in the same network, taken from each school's
    latest row, and ``above_network`` flags schools that swing more. Both
    steps are grouped aggregates; the per-network means are one row per
    network, joined back to the schools.
    """
    latest = F.max_by(F.struct("network", "state_code"), F.col("year"))
    per_school = (
        _scored(school_years)
        .groupBy("school_id")
        .agg(
            latest.alias("_latest"),
            _count().alias("scored_years"),
            mean_rounded("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.stddev_samp("score").alias("score_spread"),
        )
        .where(F.col("scored_years") >= min_years)
        .select(
            "school_id",
            F.col("_latest.state_code").alias("state_code"),
            F.col("_latest.network").alias("network"),
            "scored_years",
            "mean_score",
            "min_score",
            "max_score",
            "score_spread",
        )
    )
    per_network = per_school.groupBy(F.col("network").alias("_network")).agg(
        F.avg("score_spread").alias("network_spread")
    )
    joined = per_school.join(per_network, per_school["network"].eqNullSafe(per_network["_network"]))
    return joined.select(
        "school_id",
        "state_code",
        "network",
        F.col("scored_years").cast("bigint").alias("scored_years"),
        "mean_score",
        "min_score",
        "max_score",
        "score_spread",
        "network_spread",
        (F.col("score_spread") > F.col("network_spread")).alias("above_network"),
    )


# ------------------------------------------------------------- course tables


def institution_scorecard(course_years: DataFrame) -> DataFrame:
    """One line per institution with its category, reach and mean grades."""
    per = course_years.groupBy("institution_id").agg(
        F.min("institution_name").alias("institution_name"),
        _count().alias("offerings"),
        F.count("score").alias("scored"),
        F.count_distinct("course_name").alias("areas"),
        F.count_distinct("state_code").alias("states"),
        F.count_distinct("year").alias("years"),
        mean_rounded("score").alias("mean_score"),
        mean_rounded("general_std").alias("mean_general_std"),
        mean_rounded("subject_std").alias("mean_subject_std"),
    )
    return per.select(
        "institution_id",
        "institution_name",
        institution_category().alias("category"),
        "offerings",
        "scored",
        "areas",
        "states",
        "years",
        "mean_score",
        "mean_general_std",
        "mean_subject_std",
    )


def institution_categories(course_years: DataFrame) -> DataFrame:
    """Category of every stored (institution, name) pair, with offerings."""
    return (
        course_years.groupBy("institution_id", "institution_name")
        .agg(_count().alias("offerings"))
        .select("institution_id", "institution_name", institution_category().alias("category"), "offerings")
    )


def course_area_trend(course_years: DataFrame) -> DataFrame:
    """Mean grade per assessed area and exam year."""
    return _scored(course_years).groupBy("course_name", "year").agg(
        _count().alias("offerings"),
        F.count_distinct("institution_id").alias("institutions"),
        mean_rounded("score").alias("mean_score"),
        round_half_up(F.min("score")).alias("min_score"),
        round_half_up(F.max("score")).alias("max_score"),
        F.sum("participants").cast("bigint").alias("participants"),
    )


def grade_band_distribution(course_years: DataFrame) -> DataFrame:
    """Offerings and mean grade per state, year and grade band."""
    return course_years.groupBy("state_code", "year", "grade").agg(
        _count().alias("offerings"), mean_rounded("score").alias("mean_score")
    )


def score_component_gap(course_years: DataFrame) -> DataFrame:
    """General against subject part of the exam, per assessed area."""
    rows = course_years.where(F.col("general_std").isNotNull() & F.col("subject_std").isNotNull())
    gap = exact_change(exact_mean("general_std"), exact_mean("subject_std"))
    return rows.groupBy("course_name").agg(
        _count().alias("offerings"),
        mean_rounded("general_std").alias("mean_general_std"),
        mean_rounded("subject_std").alias("mean_subject_std"),
        round_exact(gap).alias("mean_gap"),
        mean_rounded("general_raw").alias("mean_general_raw"),
        mean_rounded("subject_raw").alias("mean_subject_raw"),
    )


def participation_rate(course_years: DataFrame) -> DataFrame:
    """Share of enrolled graduates who took the exam, per state and year."""
    rows = course_years.where(F.col("enrolled").isNotNull() & F.col("participants").isNotNull())
    agg = rows.groupBy("state_code", "year").agg(
        _count().alias("offerings"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
        F.sum("participants").cast("bigint").alias("participants"),
    )
    return agg.withColumn("rate", _rounded_sum_ratio("participants", "enrolled", 4))


def area_participation(course_years: DataFrame) -> DataFrame:
    """Enrolled, participating and their share per area and exam year."""
    rows = course_years.where(F.col("enrolled").isNotNull() & F.col("participants").isNotNull())
    agg = rows.groupBy("course_name", "year").agg(
        _count().alias("offerings"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
        F.sum("participants").cast("bigint").alias("participants"),
    )
    rate = F.when(F.col("enrolled") != 0, F.col("participants").cast("double") / F.col("enrolled"))
    return agg.withColumn("rate", rate)


def weighted_course_means(course_years: DataFrame) -> DataFrame:
    """Plain and participant-weighted mean grade per area and exam year."""
    rows = _scored(course_years)
    positive = F.col("participants") > 0
    weight = F.when(positive, F.col("participants"))
    return rows.groupBy("course_name", "year").agg(
        _count().alias("offerings"),
        F.sum("participants").cast("bigint").alias("participants"),
        mean_double("score").alias("mean_score"),
        mean_double("score", weight).alias("weighted_mean"),
    )


def state_year_course_means(course_years: DataFrame, places: DataFrame, years=COURSE_YEARS) -> DataFrame:
    """Mean grade per state with one column per exam year."""
    means = _scored(course_years).groupBy("state_code").agg(
        *pivot_mean("year", years, "score", [f"_m{y}" for y in years]),
        _count().alias("offerings"),
    )
    return _state_name(means, places).select(
        "state_code", "state_name", *[round_exact(f"_m{y}").alias(f"mean_{y}") for y in years], "offerings"
    )


def area_grade_shift(course_years: DataFrame) -> DataFrame:
    """Grade band movements per assessment area between consecutive cycles.

    For each institution and area, every graded offering with a known exam
    year is paired with the same institution's previous such offering of
    that area (an offering without a year has no place in the sequence). Per area the
    job counts those transitions, how many moved up, down or kept their
    band, their shares, and the mean band change. The window runs per
    (institution, area), whose rows are one per exam year, so no window
    partition grows with the data.
    """
    w = Window.partitionBy("institution_id", "course_name").orderBy("year")
    pairs = (
        course_years.where(F.col("grade").isNotNull() & F.col("year").isNotNull())
        .select("course_name", "grade", F.lag("grade").over(w).alias("_prev"))
        .where(F.col("_prev").isNotNull())
    )
    per_area = pairs.groupBy("course_name").agg(
        _count().alias("transitions"),
        F.count(F.when(F.col("grade") > F.col("_prev"), 1)).alias("moved_up"),
        F.count(F.when(F.col("grade") < F.col("_prev"), 1)).alias("moved_down"),
        F.count(F.when(F.col("grade") == F.col("_prev"), 1)).alias("unchanged"),
        F.sum(F.col("grade") - F.col("_prev")).cast("bigint").alias("_change"),
    )
    return per_area.select(
        "course_name",
        "transitions",
        "moved_up",
        "moved_down",
        "unchanged",
        _rounded_sum_ratio("moved_up", "transitions", 4).alias("share_up"),
        _rounded_sum_ratio("moved_down", "transitions", 4).alias("share_down"),
        _rounded_sum_ratio("_change", "transitions", 3).alias("mean_change"),
    )


def course_state_trend(course_years: DataFrame, places: DataFrame, years=COURSE_YEARS) -> DataFrame:
    """Mean course grade per state and exam year, with the change and its
    direction from the first to the last year.

    The course counterpart of the school state trend: the same plan over
    graded offerings, for states graded in both end years.
    """
    return state_trend(course_years, places, years)


def course_state_ranking(course_years: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Best states by mean grade, with institution count, range and median."""
    stats = _scored(course_years).groupBy("state_code").agg(
        exact_mean("score").alias("_mean"),
        F.count_distinct("institution_id").alias("institutions"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        exact_median("score").alias("median_score"),
    )
    best = top_k(stats, [F.col("_mean").desc(), F.col("state_code")], k)
    return (
        _state_name(best, places)
        .orderBy(F.col("_mean").desc(), F.col("state_code"))
        .select(
            "state_code",
            "state_name",
            round_exact("_mean").alias("mean_score"),
            "institutions",
            round_half_up("min_score").alias("min_score"),
            round_half_up("max_score").alias("max_score"),
            round_half_up("median_score").alias("median_score"),
        )
    )


def area_category_pivot(course_years: DataFrame) -> DataFrame:
    """Offerings and mean grade per area for each institution category."""
    tagged = _scored(course_years).withColumn("_cat", institution_category())
    aggs = []
    for label, p in CATEGORY_PREFIXES:
        aggs.append(F.count(F.when(F.col("_cat") == label, 1)).alias(f"{p}_offerings"))
        aggs.append(mean_rounded(F.when(F.col("_cat") == label, F.col("score"))).alias(f"{p}_mean"))
    out = tagged.groupBy("course_name").agg(*aggs)
    return out.select(
        "course_name",
        *[f"{p}_offerings" for _, p in CATEGORY_PREFIXES],
        *[f"{p}_mean" for _, p in CATEGORY_PREFIXES],
    )


def top_courses_by_state(course_years: DataFrame, min_offerings: int = 10, k: int = 5) -> DataFrame:
    """Per state, the best areas by mean grade among well-offered areas."""
    stats = (
        _scored(course_years)
        .groupBy("state_code", "course_name")
        .agg(_count().alias("offerings"), exact_mean("score").alias("_mean"))
        .where(F.col("offerings") >= min_offerings)
    )
    ranked = rank_within(stats, ["state_code"], [F.col("_mean").desc(), F.col("course_name")], k)
    return ranked.select(
        "state_code", F.col("rank").cast("int"), "course_name", "offerings", round_exact("_mean").alias("mean_score")
    )


def institution_concentration(course_years: DataFrame, course_rows: DataFrame, k: int = 5) -> DataFrame:
    """The largest institutions of each exam year and their share."""
    per = course_years.groupBy("year", "institution_id").agg(_count().alias("offerings"))
    totals = per.groupBy("year").agg(F.sum("offerings").alias("_total"))
    top = rank_within(per, ["year"], [F.col("offerings").desc(), F.col("institution_id")], k)
    raw = (
        course_rows.groupBy(F.col("institution_code").alias("institution_id"), F.col("year").alias("_year_text"))
        .agg(_count().alias("raw_rows"))
    )
    joined = top.join(totals, "year").join(
        raw,
        (top["institution_id"] == raw["institution_id"]) & (top["year"].cast("string") == raw["_year_text"]),
        "left",
    )
    return joined.select(
        "year",
        F.col("rank").cast("int"),
        top["institution_id"],
        "offerings",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        _rounded_sum_ratio("offerings", "_total", 4).alias("share"),
    )


def delivery_mode_comparison(course_winners: DataFrame) -> DataFrame:
    """Offerings and mean grade per delivery mode, exam year and state."""
    stored = course_winners.where(F.col("municipality").isNotNull())
    return stored.groupBy("delivery_mode", "year", "state_code").agg(
        _count().alias("offerings"),
        F.count("score").alias("scored"),
        mean_rounded("score").alias("mean_score"),
    )


def municipality_coverage(places: DataFrame, school_years: DataFrame, course_years: DataFrame) -> DataFrame:
    """Per place, schools and course offerings stored there."""
    keys = ["state_code", "municipality"]
    schools = school_years.groupBy(*keys).agg(F.count_distinct("school_id").alias("schools"))
    courses = course_years.groupBy(*keys).agg(
        _count().alias("offerings"), F.count_distinct("institution_id").alias("institutions")
    )
    out = join_null_safe(join_null_safe(places, schools, keys, "left"), courses, keys, "left")
    return out.select(
        *keys,
        "state_name",
        F.coalesce("schools", F.lit(0)).cast("bigint").alias("schools"),
        F.coalesce("offerings", F.lit(0)).cast("bigint").alias("offerings"),
        F.coalesce("institutions", F.lit(0)).cast("bigint").alias("institutions"),
    )


def state_education_profile(
    places: DataFrame, school_years: DataFrame, course_years: DataFrame, states: DataFrame
) -> DataFrame:
    """School and graduate-exam results side by side per canonical state."""
    canon = canonical_code("state_code")
    present = places.select(canon.alias("_code")).distinct()
    names = states.select(F.col("state_code").alias("_code"), "state_name")
    schools = _scored(school_years).groupBy(canon.alias("_code")).agg(
        F.count_distinct("school_id").alias("schools"), mean_rounded("score").alias("school_mean")
    )
    courses = _scored(course_years).groupBy(canon.alias("_code")).agg(
        _count().alias("offerings"),
        mean_rounded("score").alias("course_mean"),
        F.count_distinct("institution_id").alias("institutions"),
    )
    out = present.join(checked_dictionary(names), "_code", "left")
    out = join_null_safe(join_null_safe(out, schools, ["_code"], "left"), courses, ["_code"], "left")
    return out.select(
        F.col("_code").alias("state_code"),
        "state_name",
        F.coalesce("schools", F.lit(0)).cast("bigint").alias("schools"),
        "school_mean",
        F.coalesce("offerings", F.lit(0)).cast("bigint").alias("offerings"),
        "course_mean",
        F.coalesce("institutions", F.lit(0)).cast("bigint").alias("institutions"),
    )


# ------------------------------------------------------- reference SQL (DuckDB)
#
# Each analysis as plain SQL over the raw tables, on top of the load CTEs.


def _q(body: str) -> str:
    return LOADS_SQL + body


def _sql_rratio(num: str, den: str, digits: int) -> str:
    p = 10**digits
    return (
        f"(CASE WHEN {den} <> 0 THEN CAST(sign({num}) * sign({den}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) * {p} + abs({den})) // (2 * abs(CAST({den} AS HUGEINT)))) AS DOUBLE) / {p} END)"
    )


STATE_RANKING_BY_YEAR_SQL = _q(
    f"""
SELECT state_code, year, {sql_rmean('score')} AS mean_score, count(DISTINCT school_id) AS schools,
       {sql_round('min(score)')} AS min_score, {sql_round('max(score)')} AS max_score,
       {sql_round('quantile_cont(score, 0.5)')} AS median_score
FROM school_years WHERE score IS NOT NULL GROUP BY state_code, year
"""
)

MUNICIPALITY_RANKING_SQL = _q(
    f"""
SELECT state_code, municipality, rows, schools, mean_score FROM (
    SELECT state_code, municipality, count(*) AS rows, count(DISTINCT school_id) AS schools,
           avg(CAST(score AS DECIMAL(20,6))) AS m, {sql_rmean('score')} AS mean_score
    FROM school_years WHERE score IS NOT NULL GROUP BY state_code, municipality HAVING count(*) >= 30
) ORDER BY m DESC, state_code NULLS FIRST, municipality NULLS FIRST LIMIT 20
"""
)

NETWORK_COMPARISON_SQL = _q(
    f"""
SELECT network, year, count(*) AS school_years, count(score) AS scored, {sql_rmean('score')} AS mean_score,
       {sql_rmean('math_score')} AS mean_math, {sql_rmean('language_score')} AS mean_language
FROM school_years GROUP BY network, year
"""
)

SCHOOL_YEAR_COVERAGE_SQL = _q(
    """
SELECT year, count(*) AS rows, count(score) AS scored,
       count(CASE WHEN score IS NOT NULL AND math_score IS NOT NULL AND language_score IS NOT NULL
                   AND standard_score IS NOT NULL THEN 1 END) AS complete,
       count(DISTINCT state_code) AS states,
       count(DISTINCT {'s': state_code, 'm': municipality}) AS municipalities
FROM school_years GROUP BY year
"""
)

SCHOOL_IMPROVEMENT_LEADERS_SQL = _q(
    """
SELECT b.school_id, b.school_name, b.state_code, b.municipality, a.score AS score_2017, b.score AS score_2023,
       CAST(round(CAST(b.score AS DECIMAL(20,6)) - CAST(a.score AS DECIMAL(20,6)), 3) AS DOUBLE) AS change
FROM (SELECT * FROM school_years WHERE year = 2023 AND score IS NOT NULL) b
JOIN (SELECT * FROM school_years WHERE year = 2017 AND score IS NOT NULL) a ON a.school_id = b.school_id
ORDER BY CAST(b.score AS DECIMAL(20,6)) - CAST(a.score AS DECIMAL(20,6)) DESC, b.school_id LIMIT 50
"""
)

TEST_SCORE_BY_BAND_SQL = _q(
    f"""
SELECT year, band, count(*) AS rows, {sql_rmean('math_score')} AS mean_math,
       {sql_rmean('language_score')} AS mean_language, {sql_rmean('standard_score')} AS mean_standard
FROM (SELECT *, {_sql_band('score')} AS band FROM school_years WHERE score IS NOT NULL)
GROUP BY year, band
"""
)

NETWORK_STATE_PIVOT_SQL = _q(
    "SELECT state_code, count(*) AS rows, "
    + ", ".join(
        f"{sql_rmean(f'CASE WHEN network = {chr(39)}{n}{chr(39)} THEN score END')} AS {c}" for n, c in NETWORK_COLUMNS
    )
    + " FROM school_years WHERE year = 2023 AND score IS NOT NULL GROUP BY state_code"
)

SCHOOL_RANK_IN_MUNICIPALITY_SQL = _q(
    """
SELECT school_id, school_name, state_code, municipality, score,
       CAST(rank() OVER (PARTITION BY state_code, municipality ORDER BY score DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY state_code, municipality) AS schools
FROM school_years WHERE year = 2023 AND score IS NOT NULL
"""
)

SCHOOL_ATTRIBUTE_CHANGES_SQL = _q(
    """
SELECT * FROM (
    SELECT school_id, count(DISTINCT year) AS years,
           count(DISTINCT {'a': school_name, 'b': network, 'c': state_code, 'd': municipality}) AS variants,
           count(DISTINCT school_name) + max(CASE WHEN school_name IS NULL THEN 1 ELSE 0 END) AS names,
           count(DISTINCT network) + max(CASE WHEN network IS NULL THEN 1 ELSE 0 END) AS networks,
           count(DISTINCT {'c': state_code, 'd': municipality}) AS places
    FROM school_years GROUP BY school_id
) WHERE variants > 1
"""
)

_MEANS_MUNI = ", ".join(
    f"{sql_rmean(f'CASE WHEN year = {y} THEN score END')} AS mean_{y}, "
    f"avg(CASE WHEN year = {y} THEN CAST(score AS DECIMAL(20,6)) END) AS m{y}"
    for y in SCHOOL_YEARS
)

MUNICIPALITY_TREND_SQL = _q(
    f"""
SELECT state_code, municipality, {", ".join(f"mean_{y}" for y in SCHOOL_YEARS)},
       CAST(round(CAST(m2023 AS DECIMAL(38,10)) - CAST(m2017 AS DECIMAL(38,10)), 3) AS DOUBLE) AS change,
       {_sql_trend('m2017', 'm2023')} AS trend
FROM (SELECT state_code, municipality, {_MEANS_MUNI} FROM school_years WHERE score IS NOT NULL
      GROUP BY state_code, municipality)
WHERE m2017 IS NOT NULL AND m2023 IS NOT NULL
"""
)

SCHOOL_SCORE_VOLATILITY_SQL = _q(
    f"""
, per_school AS (
    SELECT school_id, first(state_code ORDER BY year DESC) AS state_code,
           first(network ORDER BY year DESC) AS network, count(*) AS scored_years,
           {sql_rmean('score')} AS mean_score, min(score) AS min_score, max(score) AS max_score,
           stddev_samp(score) AS score_spread
    FROM school_years WHERE score IS NOT NULL GROUP BY school_id HAVING count(*) >= 2
), per_network AS (
    SELECT network, avg(score_spread) AS network_spread FROM per_school GROUP BY network
)
SELECT s.school_id, s.state_code, s.network, s.scored_years, s.mean_score, s.min_score, s.max_score,
       s.score_spread, n.network_spread, s.score_spread > n.network_spread AS above_network
FROM per_school s JOIN per_network n ON s.network IS NOT DISTINCT FROM n.network
"""
)

INSTITUTION_SCORECARD_SQL = _q(
    f"""
SELECT institution_id, institution_name, {_sql_category('institution_name')} AS category, offerings, scored,
       areas, states, years, mean_score, mean_general_std, mean_subject_std
FROM (
    SELECT institution_id, min(institution_name) AS institution_name, count(*) AS offerings,
           count(score) AS scored, count(DISTINCT course_name) AS areas, count(DISTINCT state_code) AS states,
           count(DISTINCT year) AS years, {sql_rmean('score')} AS mean_score,
           {sql_rmean('general_std')} AS mean_general_std, {sql_rmean('subject_std')} AS mean_subject_std
    FROM course_years GROUP BY institution_id
)
"""
)

INSTITUTION_CATEGORIES_SQL = _q(
    f"""
SELECT institution_id, institution_name, {_sql_category('institution_name')} AS category, count(*) AS offerings
FROM course_years GROUP BY institution_id, institution_name
"""
)

COURSE_AREA_TREND_SQL = _q(
    f"""
SELECT course_name, year, count(*) AS offerings, count(DISTINCT institution_id) AS institutions,
       {sql_rmean('score')} AS mean_score, {sql_round('min(score)')} AS min_score,
       {sql_round('max(score)')} AS max_score, CAST(sum(participants) AS BIGINT) AS participants
FROM course_years WHERE score IS NOT NULL GROUP BY course_name, year
"""
)

GRADE_BAND_DISTRIBUTION_SQL = _q(
    f"""
SELECT state_code, year, grade, count(*) AS offerings, {sql_rmean('score')} AS mean_score
FROM course_years GROUP BY state_code, year, grade
"""
)

SCORE_COMPONENT_GAP_SQL = _q(
    f"""
SELECT course_name, count(*) AS offerings, {sql_rmean('general_std')} AS mean_general_std,
       {sql_rmean('subject_std')} AS mean_subject_std,
       {sql_rmean('(CAST(subject_std AS DECIMAL(20,6)) - CAST(general_std AS DECIMAL(20,6)))')} AS mean_gap,
       {sql_rmean('general_raw')} AS mean_general_raw, {sql_rmean('subject_raw')} AS mean_subject_raw
FROM course_years WHERE general_std IS NOT NULL AND subject_std IS NOT NULL GROUP BY course_name
"""
)

AREA_GRADE_SHIFT_SQL = _q(
    f"""
, pairs AS (
    SELECT course_name, grade,
           lag(grade) OVER (PARTITION BY institution_id, course_name ORDER BY year) AS prev
    FROM course_years WHERE grade IS NOT NULL AND year IS NOT NULL
), per_area AS (
    SELECT course_name, count(*) AS transitions, count(*) FILTER (WHERE grade > prev) AS moved_up,
           count(*) FILTER (WHERE grade < prev) AS moved_down, count(*) FILTER (WHERE grade = prev) AS unchanged,
           CAST(sum(grade - prev) AS BIGINT) AS change
    FROM pairs WHERE prev IS NOT NULL GROUP BY course_name
)
SELECT course_name, transitions, moved_up, moved_down, unchanged,
       {_sql_rratio('moved_up', 'transitions', 4)} AS share_up,
       {_sql_rratio('moved_down', 'transitions', 4)} AS share_down,
       {_sql_rratio('change', 'transitions', 3)} AS mean_change
FROM per_area
"""
)

PARTICIPATION_RATE_SQL = _q(
    f"""
SELECT state_code, year, offerings, enrolled, participants, {_sql_rratio('participants', 'enrolled', 4)} AS rate
FROM (SELECT state_code, year, count(*) AS offerings, CAST(sum(enrolled) AS BIGINT) AS enrolled,
             CAST(sum(participants) AS BIGINT) AS participants
      FROM course_years WHERE enrolled IS NOT NULL AND participants IS NOT NULL GROUP BY state_code, year)
"""
)

AREA_PARTICIPATION_SQL = _q(
    """
SELECT course_name, year, offerings, enrolled, participants,
       CASE WHEN enrolled <> 0 THEN CAST(participants AS DOUBLE) / enrolled END AS rate
FROM (SELECT course_name, year, count(*) AS offerings, CAST(sum(enrolled) AS BIGINT) AS enrolled,
             CAST(sum(participants) AS BIGINT) AS participants
      FROM course_years WHERE enrolled IS NOT NULL AND participants IS NOT NULL GROUP BY course_name, year)
"""
)

WEIGHTED_COURSE_MEANS_SQL = _q(
    """
SELECT course_name, year, count(*) AS offerings, CAST(sum(participants) AS BIGINT) AS participants,
       CAST(avg(CAST(score AS DECIMAL(20,6))) AS DOUBLE) AS mean_score,
       CAST(sum(CASE WHEN participants > 0 THEN CAST(score AS DECIMAL(20,6)) * participants END) AS DOUBLE)
           / sum(CASE WHEN participants > 0 THEN participants END) AS weighted_mean
FROM course_years WHERE score IS NOT NULL GROUP BY course_name, year
"""
)

STATE_YEAR_COURSE_MEANS_SQL = _q(
    f""", {STATE_NAMES_SQL}
SELECT g.state_code, n.state_name, mean_2021, mean_2022, mean_2023, offerings FROM (
    SELECT state_code, """
    + ", ".join(f"{sql_rmean(f'CASE WHEN year = {y} THEN score END')} AS mean_{y}" for y in COURSE_YEARS)
    + """, count(*) AS offerings FROM course_years WHERE score IS NOT NULL GROUP BY state_code
) g LEFT JOIN state_names n ON n.state_code = g.state_code
"""
)

COURSE_STATE_TREND_SQL = _q(
    f""", {STATE_NAMES_SQL},
t AS ({_sql_year_means(COURSE_YEARS, 'course_years', 'state_code')})
SELECT t.state_code, n.state_name, {", ".join(f"mean_{y}" for y in COURSE_YEARS)},
       {_sql_change(f'CAST(m{COURSE_YEARS[0]} AS DECIMAL(38,10))', f'CAST(m{COURSE_YEARS[-1]} AS DECIMAL(38,10))')}
           AS change,
       {_sql_trend(f'm{COURSE_YEARS[0]}', f'm{COURSE_YEARS[-1]}')} AS trend
FROM t LEFT JOIN state_names n ON n.state_code = t.state_code
WHERE m{COURSE_YEARS[0]} IS NOT NULL AND m{COURSE_YEARS[-1]} IS NOT NULL
ORDER BY change DESC, t.state_code NULLS FIRST
"""
)

COURSE_STATE_RANKING_SQL = _q(
    f""", {STATE_NAMES_SQL},
g AS (
    SELECT state_code, avg(CAST(score AS DECIMAL(20,6))) AS m, {sql_rmean('score')} AS mean_score,
           count(DISTINCT institution_id) AS institutions, min(score) AS mn, max(score) AS mx,
           quantile_cont(score, 0.5) AS md
    FROM course_years WHERE score IS NOT NULL GROUP BY state_code
)
SELECT g.state_code, n.state_name, mean_score, institutions, {sql_round('mn')} AS min_score,
       {sql_round('mx')} AS max_score, {sql_round('md')} AS median_score
FROM g LEFT JOIN state_names n ON n.state_code = g.state_code
ORDER BY m DESC, g.state_code NULLS FIRST LIMIT 10
"""
)

AREA_CATEGORY_PIVOT_SQL = _q(
    "SELECT course_name, "
    + ", ".join(f"count(CASE WHEN cat = '{label}' THEN 1 END) AS {p}_offerings" for label, p in CATEGORY_PREFIXES)
    + ", "
    + ", ".join(
        f"{sql_rmean(f'CASE WHEN cat = {chr(39)}{label}{chr(39)} THEN score END')} AS {p}_mean"
        for label, p in CATEGORY_PREFIXES
    )
    + f" FROM (SELECT *, {_sql_category('institution_name')} AS cat FROM course_years WHERE score IS NOT NULL)"
    + " GROUP BY course_name"
)

TOP_COURSES_BY_STATE_SQL = _q(
    f"""
SELECT state_code, rank, course_name, offerings, mean_score FROM (
    SELECT state_code, course_name, offerings, mean_score,
           CAST(row_number() OVER (PARTITION BY state_code ORDER BY m DESC, course_name) AS INTEGER) AS rank
    FROM (SELECT state_code, course_name, count(*) AS offerings, avg(CAST(score AS DECIMAL(20,6))) AS m,
                 {sql_rmean('score')} AS mean_score
          FROM course_years WHERE score IS NOT NULL GROUP BY state_code, course_name HAVING count(*) >= 10)
) WHERE rank <= 5
"""
)

INSTITUTION_CONCENTRATION_SQL = _q(
    f""",
per AS (SELECT year, institution_id, count(*) AS offerings FROM course_years GROUP BY year, institution_id),
tot AS (SELECT year, sum(offerings) AS total FROM per GROUP BY year),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY offerings DESC, institution_id NULLS FIRST) AS INTEGER) AS rank
        FROM per QUALIFY rank <= 5),
raw AS (SELECT institution_code, year AS year_text, count(*) AS raw_rows FROM course_rows
        GROUP BY institution_code, year)
SELECT top.year, rank, top.institution_id, offerings, COALESCE(raw_rows, 0) AS raw_rows,
       {_sql_rratio('offerings', 'total', 4)} AS share
FROM top JOIN tot ON tot.year = top.year
LEFT JOIN raw ON raw.institution_code = top.institution_id AND raw.year_text = CAST(top.year AS VARCHAR)
"""
)

DELIVERY_MODE_COMPARISON_SQL = _q(
    f"""
SELECT delivery_mode, year, state_code, count(*) AS offerings, count(score) AS scored,
       {sql_rmean('score')} AS mean_score
FROM course_win WHERE municipality IS NOT NULL GROUP BY delivery_mode, year, state_code
"""
)

MUNICIPALITY_COVERAGE_SQL = _q(
    """
SELECT p.state_code, p.municipality, p.state_name, COALESCE(s.schools, 0) AS schools,
       COALESCE(c.offerings, 0) AS offerings, COALESCE(c.institutions, 0) AS institutions
FROM places p
LEFT JOIN (SELECT state_code, municipality, count(DISTINCT school_id) AS schools FROM school_years
           GROUP BY state_code, municipality) s
  ON s.state_code IS NOT DISTINCT FROM p.state_code AND s.municipality = p.municipality
LEFT JOIN (SELECT state_code, municipality, count(*) AS offerings, count(DISTINCT institution_id) AS institutions
           FROM course_years GROUP BY state_code, municipality) c
  ON c.state_code IS NOT DISTINCT FROM p.state_code AND c.municipality = p.municipality
"""
)

STATE_EDUCATION_PROFILE_SQL = _q(
    f""",
canon_places AS (SELECT DISTINCT upper(regexp_replace(state_code, '^\\s+|\\s+$', '', 'g')) AS code FROM places),
s AS (SELECT upper(regexp_replace(state_code, '^\\s+|\\s+$', '', 'g')) AS code, count(DISTINCT school_id) AS schools,
             {sql_rmean('score')} AS school_mean
      FROM school_years WHERE score IS NOT NULL GROUP BY 1),
c AS (SELECT upper(regexp_replace(state_code, '^\\s+|\\s+$', '', 'g')) AS code, count(*) AS offerings,
             {sql_rmean('score')} AS course_mean, count(DISTINCT institution_id) AS institutions
      FROM course_years WHERE score IS NOT NULL GROUP BY 1)
SELECT p.code AS state_code, sc.state_name, COALESCE(s.schools, 0) AS schools, s.school_mean,
       COALESCE(c.offerings, 0) AS offerings, c.course_mean, COALESCE(c.institutions, 0) AS institutions
FROM canon_places p LEFT JOIN state_codes sc ON sc.state_code = p.code
LEFT JOIN s ON s.code IS NOT DISTINCT FROM p.code LEFT JOIN c ON c.code IS NOT DISTINCT FROM p.code
"""
)
