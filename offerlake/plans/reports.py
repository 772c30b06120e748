"""Reporting views over the models: counts by region, sector, occupation and skill.

Every report aggregates before it joins, so joins see at most one row per
group key, and picks ("most frequent label", "top k") are aggregates or
``row_number`` filters that Spark evaluates partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.salary import monthly_salary
from offerlake.operators import most_frequent, top_k_per_group


def offers_with_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Each current offer once, with its workplace département and region.

    The location dimension has one row per postal code, so this is the mart
    with its qualification and sector fan-out collapsed.
    """
    return fact.join(locations, on="postal_code", how="left")


def skill_codes(staged: DataFrame) -> Column:
    """The distinct non-NULL skill codes of an offer's list (empty for a NULL list)."""
    codes = F.transform(F.coalesce(F.col("competences"), F.array()), lambda e: e.getField("code"))
    return F.array_distinct(F.filter(codes, lambda c: c.isNotNull()))


def offer_skills(staged: DataFrame, *keep: str) -> DataFrame:
    """One row per (offer, distinct skill code)."""
    return staged.select(*keep, F.explode(skill_codes(staged)).alias("skill_id"))


def with_best_label(
    df: DataFrame, group: list[str], label: str, out: str, sums: dict[str, Column]
) -> DataFrame:
    """Aggregate ``sums`` per group and pick its most frequent non-NULL label.

    Two aggregation levels and no join: first per (group, label), then per
    group, taking the label with the most rows (ties to the smallest, NULL only
    if every label is NULL).
    """
    per_label = df.groupBy(*group, label).agg(F.count(F.lit(1)).alias("__n"), *[c.alias(k) for k, c in sums.items()])
    best = F.min(F.struct(F.col(label).isNull().alias("a"), (-F.col("__n")).alias("b"), F.col(label).alias("c")))
    return per_label.groupBy(*group).agg(
        *[F.sum(k).cast("long").alias(k) for k in sums], best.getField("c").alias(out)
    )


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k (a global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def offers_by_region(offers: DataFrame) -> DataFrame:
    return offers.groupBy("region_name").agg(F.count_distinct("job_offer_id").alias("offers"))


def offers_by_sector(staged: DataFrame) -> DataFrame:
    return staged.groupBy(
        F.col("activity_sector_code").alias("sector_code"), F.col("activity_sector_label").alias("sector_label")
    ).agg(F.count(F.lit(1)).alias("offers"))


def contract_mix(mart: DataFrame) -> DataFrame:
    return mart.groupBy("region_name", "sector_code", "contract_type_code").agg(
        F.count_distinct("job_offer_id").alias("offers")
    )


def top_sectors(staged: DataFrame, k: int = 10) -> DataFrame:
    grouped = with_best_label(
        staged.where(F.col("activity_sector_code").isNotNull()).withColumnRenamed("activity_sector_code", "sector_code"),
        ["sector_code"],
        "activity_sector_label",
        "sector_label",
        {"offers": F.count(F.lit(1))},
    )
    top = ranked(grouped, [F.col("offers").desc(), F.col("sector_code").asc()], k)
    return top.select("rank", "sector_code", "sector_label", "offers")


def hard_to_fill_jobs(staged: DataFrame, k: int = 20, min_offers: int = 30) -> DataFrame:
    grouped = with_best_label(
        staged.where(F.col("rome_code").isNotNull()),
        ["rome_code"],
        "rome_label",
        "rome_label_best",
        {"offers": F.count(F.lit(1)), "flagged": F.count_if(F.col("is_hard_to_fill"))},
    ).where(F.col("offers") >= min_offers)
    shared = grouped.withColumn("share", F.col("flagged") / F.col("offers"))
    top = ranked(shared, [F.col("share").desc(), F.col("offers").desc(), F.col("rome_code").asc()], k)
    return top.select("rank", "rome_code", F.col("rome_label_best").alias("rome_label"), "offers", "flagged", "share")


def region_offer_profile(offers: DataFrame) -> DataFrame:
    flags = {
        "hard_to_fill": "is_hard_to_fill",
        "apprenticeship": "is_apprenticeship",
        "accessible": "is_disabled_accessible",
        "adapted": "is_adapted_company",
    }
    grouped = offers.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("offers"),
        *[F.count_if(F.col(src)).alias(name) for name, src in flags.items()],
        F.count("is_hard_to_fill").alias("__known"),
    )
    share = F.when(F.col("__known") > 0, F.col("hard_to_fill") / F.col("__known"))
    return grouped.select(
        "region_name", "offers", "hard_to_fill", "apprenticeship", "accessible", "adapted",
        share.cast("double").alias("hard_to_fill_share"),
    )


def top_employers(offers: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        offers.where(F.col("company_name").isNotNull() & F.col("region_name").isNotNull())
        .groupBy("region_name", "company_name")
        .agg(F.count_distinct("job_offer_id").alias("offers"))
    )
    top = top_k_per_group(counts, "region_name", [F.col("offers").desc(), F.col("company_name").asc()], k)
    return top.select("region_name", "rank", "company_name", "offers")


def occupation_by_region(offers: DataFrame) -> DataFrame:
    """Offers, hard-to-fill offers and positions per (occupation, region).

    The label is the occupation code's most frequent non-NULL label over all
    its offers (every region), so one code reads the same on every row.
    """
    counts = offers.groupBy("rome_code", "region_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("is_hard_to_fill")).alias("hard_to_fill"),
        F.sum(F.coalesce(F.col("number_of_positions"), F.lit(0))).cast("long").alias("positions"),
    )
    labels = most_frequent(offers, "rome_code", "rome_label", "code_label")
    joined = counts.join(labels, counts["rome_code"].eqNullSafe(labels["rome_code"]), "left")
    return joined.select(
        counts["rome_code"], "region_name", F.col("code_label").alias("rome_label"), "offers", "hard_to_fill", "positions"
    )


def rome_sector_matrix(staged: DataFrame) -> DataFrame:
    counts = staged.groupBy("rome_code", F.col("activity_sector_code").alias("sector_code")).agg(
        F.count(F.lit(1)).alias("offers")
    )
    total = F.sum("offers").over(Window.partitionBy("rome_code"))
    return counts.withColumn("share", (F.col("offers") / total).cast("double"))


def contract_type_monthly(staged: DataFrame) -> DataFrame:
    return staged.groupBy(
        F.date_format("created_at", "yyyy-MM").alias("year_month"), "contract_type_code"
    ).agg(F.count(F.lit(1)).alias("offers"))


def skill_demand_by_region(staged: DataFrame, postal: DataFrame, skills: DataFrame) -> DataFrame:
    located = staged.join(
        postal.select(F.col("postal_code").alias("workplace_postal_code"), "region_name"),
        on="workplace_postal_code",
        how="inner",
    )
    counts = offer_skills(located, "region_name").groupBy("region_name", "skill_id").agg(
        F.count(F.lit(1)).alias("offers")
    )
    return counts.join(skills, on="skill_id", how="left").select("region_name", "skill_id", "skill_label", "offers")


def top_skills_per_rome(staged: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        offer_skills(staged.where(F.col("rome_code").isNotNull()), "rome_code")
        .groupBy("rome_code", "skill_id")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    top = top_k_per_group(counts, "rome_code", [F.col("offers").desc(), F.col("skill_id").asc()], k)
    return top.join(skills, on="skill_id", how="left").select("rome_code", "rank", "skill_id", "skill_label", "offers")


def formation_levels_by_rome(staged: DataFrame) -> DataFrame:
    levels = F.array_distinct(
        F.filter(
            F.transform(F.coalesce(F.col("formations"), F.array()), lambda e: e.getField("niveauLibelle")),
            lambda v: v.isNotNull(),
        )
    )
    per_offer = F.when(F.size(levels) > 0, levels).otherwise(F.array(F.lit(None).cast("string")))
    exploded = staged.where(F.col("rome_code").isNotNull()).select(
        "rome_code", F.explode(per_offer).alias("level_label")
    )
    return exploded.groupBy("rome_code", "level_label").agg(F.count(F.lit(1)).alias("offers"))


def skill_label_top(staged: DataFrame) -> DataFrame:
    """Per skill code, its most frequent label (NULL competes as a label) and element count.

    Exact counts per (code, label) are cheap: the partial aggregate collapses
    each task's elements to one row per pair before the shuffle.
    """
    elements = staged.select(F.inline("competences")).where(F.col("code").isNotNull())
    per_label = elements.groupBy("code", "libelle").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("b"), F.col("libelle").alias("c")))
    return per_label.groupBy(F.col("code").alias("skill_id")).agg(
        best.getField("c").alias("skill_label"), F.sum("n").cast("long").alias("elements")
    )


def top_skills(staged: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` skill codes with the most list elements, with exact counts."""
    elements = staged.select(F.inline("competences")).where(F.col("code").isNotNull())
    counts = elements.groupBy(F.col("code").alias("skill_id")).agg(F.count(F.lit(1)).cast("double").alias("est_elements"))
    top = ranked(counts, [F.col("est_elements").desc(), F.col("skill_id").asc()], k)
    return top.select("rank", "skill_id", "est_elements")


def skill_cooccurrence(staged: DataFrame, min_offers: int = 20) -> DataFrame:
    """Pairs of skill codes listed together in at least ``min_offers`` offers.

    A pair can reach the threshold only if both codes do, so each offer's
    codes are first cut to the frequent ones; pairs are then generated inside
    each offer's sorted code list (at most n(n-1)/2 for a list of n frequent
    codes) and counted with a partial aggregate.
    """
    pairs_of_offer = offer_skills(staged, "job_offer_id")
    code_offers = pairs_of_offer.groupBy("skill_id").agg(F.count(F.lit(1)).alias("offers"))
    frequent = code_offers.where(F.col("offers") >= min_offers).select("skill_id")
    kept = pairs_of_offer.join(frequent, on="skill_id", how="left_semi")
    lists = kept.groupBy("job_offer_id").agg(F.array_sort(F.collect_list("skill_id")).alias("codes"))
    n = F.size("codes")
    pairs = F.flatten(
        F.transform(
            "codes",
            lambda a, i: F.transform(F.slice("codes", i + 2, F.greatest(n - i - 1, F.lit(0))), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))),
        )
    )
    counted = (
        lists.where(n >= 2)
        .select(F.inline(pairs))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("offers"))
        .where(F.col("offers") >= min_offers)
    )
    a = code_offers.select(F.col("skill_id").alias("skill_a"), F.col("offers").alias("offers_a"))
    b = code_offers.select(F.col("skill_id").alias("skill_b"), F.col("offers").alias("offers_b"))
    return counted.join(a, "skill_a").join(b, "skill_b").select("skill_a", "skill_b", "offers", "offers_a", "offers_b")


def offer_age_quantiles(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact offer count and approximate median / 90th percentile age per region.

    ``percentile_approx`` keeps a bounded quantile summary per group, with a
    rank error of at most ``offers / accuracy``.
    """
    return offers.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.percentile_approx("days_since_creation", 0.5, accuracy).cast("long").alias("p50_days"),
        F.percentile_approx("days_since_creation", 0.9, accuracy).cast("long").alias("p90_days"),
    )


def postal_code_ambiguity(raw_postal: DataFrame, postal: DataFrame) -> DataFrame:
    padded = raw_postal.where(F.col("nom_region").isNotNull()).withColumn(
        "postal_code", F.lpad("code_postal", 5, "0")
    )
    grouped = padded.groupBy("postal_code").agg(
        F.count_distinct("libelle").alias("towns"),
        F.count_distinct("code_departement").alias("departments"),
        F.count_distinct("nom_region").alias("regions"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    ambiguous = grouped.where((F.col("towns") > 1) | (F.col("departments") > 1) | (F.col("regions") > 1))
    kept = postal.select("postal_code", F.col("region_name").alias("kept_region"), F.col("city_name").alias("kept_city"))
    return ambiguous.join(kept, on="postal_code", how="left")


def salary_by_rome(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per occupation code: offers, offers with a readable salary, approximate median bounds.

    Salaries are monthly gross amounts parsed from the free-text label; the
    medians come from a bounded quantile summary per group (rank error at
    most ``with_salary / accuracy``).
    """
    parsed = staged.where(F.col("rome_code").isNotNull()).withColumn(
        "__pay", monthly_salary(F.col("salary_label"), F.col("work_duration_label"))
    )
    return parsed.groupBy("rome_code").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("__pay.low").alias("with_salary"),
        F.percentile_approx("__pay.low", 0.5, accuracy).alias("median_monthly_low"),
        F.percentile_approx("__pay.high", 0.5, accuracy).alias("median_monthly_high"),
    )


def related_occupations(staged: DataFrame, k: int = 5) -> DataFrame:
    """For each occupation code the ``k`` others whose offers ask for the most similar skills.

    Similarity is the cosine of the offers per skill.  Offers are counted first, so the pairs that
    share a skill number at most the square of the occupation codes, however many offers there are.
    """
    counts = offer_skills(staged.where(F.col("rome_code").isNotNull()), "rome_code").groupBy("rome_code", "skill_id")
    counts = counts.agg(F.count(F.lit(1)).alias("n"))
    norms = counts.groupBy("rome_code").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    other = counts.toDF("related_code", "skill_id", "m")
    shared = (
        counts.join(other, "skill_id")
        .where("rome_code <> related_code")
        .groupBy("rome_code", "related_code")
        .agg(F.sum(F.col("n") * F.col("m")).alias("product"), F.count(F.lit(1)).alias("shared_skills"))
    )
    similarity = F.round(F.col("product") / (F.least("norm", "norm2") * F.greatest("norm", "norm2")), 9)
    scored = shared.join(norms, "rome_code").join(norms.toDF("related_code", "norm2"), "related_code")
    order = Window.partitionBy("rome_code").orderBy(F.desc("similarity"), "related_code")
    return (
        scored.withColumn("similarity", similarity)
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("rome_code", "rank", "related_code", "similarity", "shared_skills")
    )
