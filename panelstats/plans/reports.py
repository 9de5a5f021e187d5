"""Statistical reports over the stored tables.

Every report takes the stored tables as DataFrames and returns a lazy
DataFrame; nothing is collected. Group keys use the stored text as written,
so ``sp`` and ``SP`` are separate groups. Means are computed with exact
decimal sums and rounded half away from zero, so results do not depend on
how the data is partitioned.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.labels import (
    CATEGORY_PREFIXES,
    INSTITUTION_DEFAULT,
    INSTITUTION_RULES,
    QUALITY_BANDS,
    QUALITY_DEFAULT,
    TREND_LABELS,
    band,
    classify_keywords,
    exact_change,
    exact_mean,
    exact_value,
    mean_double,
    mean_of,
    round_exact,
    round_half_up,
    trend,
)
from panelstats.operators.joins import lookup_label, with_state_name
from panelstats.operators.stats import exact_median, pivot_mean, rank_within, top_k
from panelstats.plans.loads import LOADS_SQL
from panelstats.sources.tables import SCHOOL_YEARS

COURSE_YEARS = (2021, 2022, 2023)


def _scored(df: DataFrame) -> DataFrame:
    return df.where(F.col("score").isNotNull())


def _state_name(df: DataFrame, places: DataFrame) -> DataFrame:
    """Label each raw state code with its name.

    ``places`` is either the places dimension (one name per raw code) or the
    27-row state dictionary (matched on the trimmed, upper-cased code). Both
    give the same names for codes of stored facts, because places is built
    from those facts with that dictionary; the dictionary is much cheaper
    when the facts are planned from raw files.
    """
    if "municipality" not in places.columns:
        return with_state_name(df, places)
    return lookup_label(df, places, "state_code", "state_name")


# ------------------------------------------------------------ the five reports


def state_ranking(school_years: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Best states by mean school score, with school count, range and median."""
    stats = _scored(school_years).groupBy("state_code").agg(
        exact_mean("score").alias("_mean"),
        F.count_distinct("school_id").alias("schools"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        exact_median("score").alias("median_score"),
    )
    best = top_k(stats, [F.col("_mean").desc(), F.col("state_code").asc()], k)
    return _state_name(best, places).orderBy(F.col("_mean").desc(), F.col("state_code")).select(
        "state_code",
        "state_name",
        round_exact("_mean").alias("mean_score"),
        "schools",
        round_half_up("min_score").alias("min_score"),
        round_half_up("max_score").alias("max_score"),
        round_half_up("median_score").alias("median_score"),
    )


def top_courses(course_years: DataFrame, min_offerings: int = 30, k: int = 15) -> DataFrame:
    """Best widely offered courses by mean grade, with their reach."""
    stats = (
        _scored(course_years)
        .groupBy("course_name")
        .agg(
            exact_mean("score").alias("_mean"),
            F.count(F.lit(1)).alias("offerings"),
            F.count_distinct("state_code").alias("states"),
            F.count_distinct("institution_id").alias("institutions"),
            F.sum("enrolled").alias("enrolled"),
        )
        .where(F.col("offerings") >= min_offerings)
    )
    return top_k(stats, [F.col("_mean").desc(), F.col("course_name").asc()], k).select(
        "course_name",
        round_exact("_mean").alias("mean_score"),
        "offerings",
        "states",
        "institutions",
        F.col("enrolled").cast("bigint").alias("enrolled"),
    )


def _trend_columns(df: DataFrame, first: int, last: int) -> DataFrame:
    change = exact_change(f"_m{first}", f"_m{last}")
    return df.withColumn("change", round_exact(change)).withColumn(
        "trend", trend(f"_m{first}", f"_m{last}", TREND_LABELS)
    )


def _year_means(df: DataFrame, keys, years) -> DataFrame:
    return _scored(df).groupBy(*keys).agg(
        *pivot_mean("year", years, "score", [f"_m{y}" for y in years])
    )


def state_trend(school_years: DataFrame, places: DataFrame, years=SCHOOL_YEARS) -> DataFrame:
    """State means per year and the change from the first to the last year."""
    first, last = years[0], years[-1]
    means = _year_means(school_years, ["state_code"], years).where(
        F.col(f"_m{first}").isNotNull() & F.col(f"_m{last}").isNotNull()
    )
    out = _trend_columns(_state_name(means, places), first, last)
    return out.orderBy(F.col("change").desc(), F.col("state_code")).select(
        "state_code",
        "state_name",
        *[round_exact(f"_m{y}").alias(f"mean_{y}") for y in years],
        "change",
        "trend",
    )


def institution_category(name_col: str = "institution_name"):
    return classify_keywords(F.col(name_col), INSTITUTION_RULES, INSTITUTION_DEFAULT)


def institution_mix(course_years: DataFrame, places: DataFrame, k: int = 20) -> DataFrame:
    """Per state, institution count and mean grade per institution category."""
    labels = [label for label, _ in CATEGORY_PREFIXES]
    tagged = _scored(course_years).withColumn("_cat", institution_category())
    aggs = []
    for label, prefix in CATEGORY_PREFIXES:
        in_cat = F.col("_cat") == F.lit(label)
        aggs.append(F.count_distinct(F.when(in_cat, F.col("institution_id"))).alias(f"{prefix}_count"))
        aggs.append(exact_mean(F.when(in_cat, F.col("score"))).alias(f"_{prefix}_mean"))
    assert len(labels) == 3
    stats = tagged.groupBy("state_code").agg(*aggs)
    zero = exact_value(F.lit(0.0))
    fed = F.coalesce(F.col("_federal_mean"), zero)
    nonprofit = F.coalesce(F.col("_nonprofit_mean"), zero)
    best = top_k(
        stats.withColumn("_fed", fed).withColumn("_nonprofit", nonprofit),
        [F.col("_fed").desc(), F.col("_nonprofit").desc(), F.col("state_code").asc()],
        k,
    )
    return (
        _state_name(best, places)
        .orderBy(F.col("_fed").desc(), F.col("_nonprofit").desc(), F.col("state_code"))
        .select(
            "state_code",
            "state_name",
            *[F.col(f"{p}_count") for _, p in CATEGORY_PREFIXES],
            *[
                round_exact(F.coalesce(F.col(f"_{p}_mean"), zero)).alias(f"{p}_mean")
                for _, p in CATEGORY_PREFIXES
            ],
        )
    )


SCHOOL_IDENTITY = ("school_id", "school_name", "state_code", "municipality", "network")


def school_quality_bands(school_years: DataFrame, min_years: int = 2) -> DataFrame:
    """Every school scored in at least ``min_years`` years, banded by its mean.

    A school is the whole identity tuple, NULLs equal, so a changed name,
    network or place splits it.
    """
    per_school = (
        _scored(school_years)
        .groupBy(*SCHOOL_IDENTITY)
        .agg(
            # A school has one row per year, so they need not be told apart.
            F.count("year").alias("years"),
            exact_mean("score").alias("_mean"),
            mean_double("math_score").alias("mean_math"),
            mean_double("language_score").alias("mean_language"),
        )
        .where(F.col("years") >= min_years)
    )
    return per_school.select(
        *SCHOOL_IDENTITY,
        "years",
        F.col("_mean.value").alias("mean_score"),
        "mean_math",
        "mean_language",
        band("_mean.value", QUALITY_BANDS, QUALITY_DEFAULT).alias("band"),
        "_mean",
    )


def quality_distribution(school_years: DataFrame, min_years: int = 2) -> DataFrame:
    """Schools and their mean score per municipality and quality band.

    The group mean is an unweighted mean of school means. A school mean such as a third
    has no end as a decimal number, so school means are added up as multiples of the
    least common multiple of the possible year counts and divided once at the end.
    """
    multiple = lcm(*range(1, len(SCHOOL_YEARS) + 1))
    grouped = school_quality_bands(school_years, min_years).groupBy("state_code", "municipality", "band").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count("_mean.exact").alias("_exact"),
        F.sum(F.col("_mean.exact") * F.lit(multiple)).alias("_multiples"),
        exact_mean("mean_score").alias("_mean"),
    )
    exact = F.when(F.col("_exact") == F.col("schools"), F.col("_multiples") / (F.col("schools") * F.lit(multiple)))
    mean = mean_of(F.coalesce(exact.cast("double"), F.col("_mean.value")), exact)
    return grouped.withColumn("_mean", mean).orderBy(
        F.col("_mean").desc(), F.col("schools").desc(), "state_code", "municipality", "band"
    ).select(
        "state_code",
        "municipality",
        "band",
        "schools",
        round_exact("_mean").alias("mean_score"),
    )


# ------------------------------------------------------- reference SQL (DuckDB)
#
# The reports as plain SQL over the raw tables, on top of the load CTEs.
# Means are rounded half away from zero with exact integer arithmetic on
# micro-units, so the reference never depends on floating-point sum order.


def sql_rmean(x: str, digits: int = 3) -> str:
    """SQL: exact mean of ``x`` rounded half away from zero, as a double."""
    s = f"SUM(CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"COUNT({x})"
    p = 10**digits
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) * {p} + {n} * 1000000) "
        f"// (2 * {n} * 1000000)) AS DOUBLE) / {p} END)"
    )


def sql_round(x: str, digits: int = 3) -> str:
    """SQL: a double rounded half away from zero after scaling."""
    p = 10**digits
    return f"(round(({x}) * {p}) / {p})"


STATE_NAMES_SQL = "state_names AS (SELECT state_code, min(state_name) AS state_name FROM places GROUP BY state_code)"

STATE_RANKING_SQL = (
    LOADS_SQL
    + f""", {STATE_NAMES_SQL},
g AS (
    SELECT state_code, avg(CAST(score AS DECIMAL(20,6))) AS m, {sql_rmean('score')} AS mean_score,
           count(DISTINCT school_id) AS schools, min(score) AS mn, max(score) AS mx,
           quantile_cont(score, 0.5) AS md
    FROM school_years WHERE score IS NOT NULL GROUP BY state_code
)
SELECT g.state_code, n.state_name, mean_score, schools, {sql_round('mn')} AS min_score,
       {sql_round('mx')} AS max_score, {sql_round('md')} AS median_score
FROM g LEFT JOIN state_names n ON n.state_code = g.state_code
ORDER BY m DESC, g.state_code NULLS FIRST LIMIT 10
"""
)

TOP_COURSES_SQL = (
    LOADS_SQL
    + f"""
SELECT course_name, mean_score, offerings, states, institutions, enrolled FROM (
    SELECT course_name, avg(CAST(score AS DECIMAL(20,6))) AS m, {sql_rmean('score')} AS mean_score,
           count(*) AS offerings, count(DISTINCT state_code) AS states,
           count(DISTINCT institution_id) AS institutions, CAST(sum(enrolled) AS BIGINT) AS enrolled
    FROM course_years WHERE score IS NOT NULL GROUP BY course_name HAVING count(*) >= 30
) ORDER BY m DESC, course_name NULLS FIRST LIMIT 15
"""
)


def _sql_year_means(years, table: str, keys: str) -> str:
    cols = ", ".join(
        f"{sql_rmean(f'CASE WHEN year = {y} THEN score END')} AS mean_{y}, "
        f"avg(CASE WHEN year = {y} THEN CAST(score AS DECIMAL(20,6)) END) AS m{y}"
        for y in years
    )
    return f"SELECT {keys}, {cols} FROM {table} WHERE score IS NOT NULL GROUP BY {keys}"


def _sql_trend(first: str, last: str) -> str:
    up, down, flat = TREND_LABELS
    return (
        f"CASE WHEN {last} > {first} THEN '{up}' WHEN {last} < {first} THEN '{down}' ELSE '{flat}' END"
    )


def _sql_change(first: str, last: str) -> str:
    # Difference of exact decimal means, rounded half away from zero.
    return f"CAST(round({last} - {first}, 3) AS DOUBLE)"


STATE_TREND_SQL = (
    LOADS_SQL
    + f""", {STATE_NAMES_SQL},
t AS ({_sql_year_means(SCHOOL_YEARS, 'school_years', 'state_code')})
SELECT t.state_code, n.state_name, {", ".join(f"mean_{y}" for y in SCHOOL_YEARS)},
       {_sql_change('CAST(m2017 AS DECIMAL(38,10))', 'CAST(m2023 AS DECIMAL(38,10))')} AS change,
       {_sql_trend('m2017', 'm2023')} AS trend
FROM t LEFT JOIN state_names n ON n.state_code = t.state_code
WHERE m2017 IS NOT NULL AND m2023 IS NOT NULL
ORDER BY change DESC, t.state_code NULLS FIRST
"""
)


def _sql_category(name: str) -> str:
    whens = []
    for words, label in INSTITUTION_RULES:
        cond = " OR ".join(f"upper({name}) LIKE '%{w}%'" for w in words)
        whens.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{INSTITUTION_DEFAULT}' END"


def _sql_mix_columns() -> str:
    counts = ", ".join(
        f"count(DISTINCT CASE WHEN cat = '{label}' THEN institution_id END) AS {p}_count"
        for label, p in CATEGORY_PREFIXES
    )
    means = ", ".join(
        f"COALESCE({sql_rmean(f'CASE WHEN cat = {chr(39)}{label}{chr(39)} THEN score END')}, 0.0) AS {p}_mean, "
        f"COALESCE(avg(CASE WHEN cat = '{label}' THEN CAST(score AS DECIMAL(20,6)) END), 0) AS m_{p}"
        for label, p in CATEGORY_PREFIXES
    )
    return counts + ", " + means


INSTITUTION_MIX_SQL = (
    LOADS_SQL
    + f""", {STATE_NAMES_SQL},
c AS (SELECT *, {_sql_category('institution_name')} AS cat FROM course_years WHERE score IS NOT NULL),
g AS (SELECT state_code, {_sql_mix_columns()} FROM c GROUP BY state_code)
SELECT g.state_code, n.state_name, federal_count, nonprofit_count, forprofit_count,
       federal_mean, nonprofit_mean, forprofit_mean
FROM g LEFT JOIN state_names n ON n.state_code = g.state_code
ORDER BY m_federal DESC, m_nonprofit DESC, g.state_code NULLS FIRST LIMIT 20
"""
)


def _sql_band(x: str) -> str:
    whens = " ".join(f"WHEN {x} >= {b} THEN '{label}'" for b, label in QUALITY_BANDS)
    return f"CASE {whens} ELSE '{QUALITY_DEFAULT}' END"


SCHOOL_BANDS_SQL_CTE = f"""
sch AS (
    SELECT school_id, school_name, state_code, municipality, network,
           count(DISTINCT year) AS years,
           sum(CAST(round(score * 1000000) AS HUGEINT)) AS su, count(*) AS n,
           avg(math_score) AS mean_math, avg(language_score) AS mean_language
    FROM school_years WHERE score IS NOT NULL
    GROUP BY school_id, school_name, state_code, municipality, network
    HAVING count(DISTINCT year) >= 2
),
bands AS (
    SELECT *, su / (n * 1000000.0) AS mean_score,
           {_sql_band('su / (n * 1000000.0)')} AS band
    FROM sch
)"""

SCHOOL_QUALITY_BANDS_SQL = (
    LOADS_SQL
    + ", "
    + SCHOOL_BANDS_SQL_CTE
    + """
SELECT school_id, school_name, state_code, municipality, network, years, mean_score,
       mean_math, mean_language, band FROM bands
"""
)

# School means are su / (n * 10^6) with n <= 4; scaled by 12 (the least
# common multiple of 1..4) every school mean is an exact integer count of
# micro-units, so the group mean can be rounded with integer arithmetic.
QUALITY_DISTRIBUTION_SQL = (
    LOADS_SQL
    + ", "
    + SCHOOL_BANDS_SQL_CTE
    + """,
d AS (
    SELECT state_code, municipality, band, count(*) AS schools,
           sum(su * (12 // n)) AS t
    FROM bands GROUP BY state_code, municipality, band
)
SELECT state_code, municipality, band, schools,
       CAST(sign(t) * ((2 * abs(t) * 1000 + schools * 12 * 1000000) // (2 * schools * 12 * 1000000)) AS DOUBLE)
           / 1000 AS mean_score
FROM d
ORDER BY t / (schools * 12.0) DESC, schools DESC, state_code NULLS FIRST, municipality NULLS FIRST, band
"""
)
