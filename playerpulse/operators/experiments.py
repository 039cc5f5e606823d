"""A/B test summaries, lift and significance.

Rates and means are written as single fractions of exact sums and counts and
rounded once, so a value such as 1.005 rounds to 1.01 rather than drifting
through an intermediate rounded rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.functions.rules import money, pct2, ratio2
from playerpulse.functions.tails import chi_square_p, normal_two_sided_p

Z_95 = 1.959964  # two-sided 95% quantile of the standard normal


def ab_summary(assignments: DataFrame) -> DataFrame:
    """Per test group as stored: size, conversions, 14-day retention and mean
    and total 14-day revenue.  Every row counts, repeats included."""
    out = assignments.groupBy("test_group").agg(
        F.count(F.lit(1)).alias("assigned_players"),
        F.sum("deposit_converted").cast("bigint").alias("deposit_conversions"),
        F.sum("retained_14d").cast("bigint").alias("retained_14d_players"),
        F.sum("revenue_14d").alias("_rev"),
        F.count("revenue_14d").alias("_rev_n"),
    )
    return out.select(
        "test_group",
        "assigned_players",
        "deposit_conversions",
        pct2(F.col("deposit_conversions"), F.col("assigned_players")).alias("deposit_conversion_rate_pct"),
        "retained_14d_players",
        pct2(F.col("retained_14d_players"), F.col("assigned_players")).alias("retention_14d_rate_pct"),
        ratio2(F.col("_rev"), F.col("_rev_n")).alias("avg_revenue_14d"),
        money(F.col("_rev")).alias("total_revenue_14d"),
    ).orderBy(F.col("test_group").asc_nulls_last())


def arm_stats(assignments: DataFrame) -> DataFrame:
    """Per test group: unrounded users, conversions, rate and mean revenue."""
    out = assignments.groupBy("test_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("deposit_converted").cast("bigint").alias("converted"),
        F.sum("revenue_14d").alias("_rev"),
        F.count("revenue_14d").alias("_rev_n"),
    )
    return out.select(
        "test_group",
        "users",
        "converted",
        (F.col("converted").cast("double") / F.col("users").cast("double")).alias("conversion_rate"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_rev_n").cast("double")).alias("mean_revenue_14d"),
    ).orderBy(F.col("test_group").asc_nulls_last())


def _arm(group: str, value: Column) -> Column:
    return F.when(F.col("test_group") == F.lit(group), value)


def ab_lift(assignments: DataFrame, control: str = C.CONTROL, variant: str = C.VARIANT) -> DataFrame:
    """One row comparing ``variant`` with ``control``: conversion rates,
    absolute and relative conversion lift, mean revenue and its lift.

    Each value is one exact fraction rounded once; a missing arm makes its own
    columns and every lift null.  Other groups are ignored.
    """
    arms = assignments.where(F.col("test_group").isin(control, variant))
    one = arms.agg(
        F.count(_arm(control, F.lit(1))).alias("cn"),
        F.sum(_arm(control, F.col("deposit_converted"))).cast("bigint").alias("cc"),
        F.sum(_arm(control, F.col("revenue_14d"))).alias("cs"),
        F.count(_arm(control, F.col("revenue_14d"))).alias("ck"),
        F.count(_arm(variant, F.lit(1))).alias("vn"),
        F.sum(_arm(variant, F.col("deposit_converted"))).cast("bigint").alias("vc"),
        F.sum(_arm(variant, F.col("revenue_14d"))).alias("vs"),
        F.count(_arm(variant, F.col("revenue_14d"))).alias("vk"),
    )
    cn = F.when(F.col("cn") > 0, F.col("cn"))
    vn = F.when(F.col("vn") > 0, F.col("vn"))
    cc, vc = F.col("cc"), F.col("vc")
    d = "decimal(22,0)"
    # (vc/vn - cc/cn) written over the common denominator vn*cn.
    lift_num = vc.cast(d) * cn.cast(d) - cc.cast(d) * vn.cast(d)
    cs = F.col("cs").cast("decimal(26,2)")
    vs = F.col("vs").cast("decimal(26,2)")
    ck = F.when(F.col("ck") > 0, F.col("ck")).cast(d)
    vk = F.when(F.col("vk") > 0, F.col("vk")).cast(d)
    return one.select(
        cn.cast("bigint").alias("control_users"),
        F.when(cn.isNotNull(), cc).alias("control_converted"),
        pct2(cc, cn).alias("control_conversion_rate_pct"),
        vn.cast("bigint").alias("variant_users"),
        F.when(vn.isNotNull(), vc).alias("variant_converted"),
        pct2(vc, vn).alias("variant_conversion_rate_pct"),
        ratio2(lift_num * F.lit(100), vn.cast(d) * cn.cast(d)).alias("absolute_lift_points"),
        ratio2(lift_num * F.lit(100), cc.cast(d) * vn.cast(d)).alias("relative_lift_pct"),
        ratio2(F.col("cs"), ck).alias("control_avg_revenue_14d"),
        ratio2(F.col("vs"), vk).alias("variant_avg_revenue_14d"),
        ratio2(vs * ck - cs * vk, vk * ck).alias("avg_revenue_lift"),
    )


def ab_lift_significance(assignments: DataFrame, control: str = C.CONTROL, variant: str = C.VARIANT) -> DataFrame:
    """Two-proportion z test of the variant's conversion against control's,
    with the two-sided p-value and a 95% interval for the difference."""
    conv = F.coalesce(F.col("deposit_converted"), F.lit(0)).cast("double")
    one = assignments.agg(
        F.count(_arm(control, F.lit(1))).alias("nc"),
        F.sum(_arm(control, conv)).alias("xc"),
        F.count(_arm(variant, F.lit(1))).alias("nv"),
        F.sum(_arm(variant, conv)).alias("xv"),
    )
    nc = F.when(F.col("nc") > 0, F.col("nc").cast("double"))
    nv = F.when(F.col("nv") > 0, F.col("nv").cast("double"))
    pc = F.col("xc") / nc
    pv = F.col("xv") / nv
    pooled = (F.col("xc") + F.col("xv")) / (nc + nv)
    den = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nv))
    z = F.when(den > 0, (pv - pc) / den)
    half = F.lit(Z_95) * F.sqrt(pc * (F.lit(1.0) - pc) / nc + pv * (F.lit(1.0) - pv) / nv)
    diff = pv - pc
    return one.select(
        F.col("nc").cast("bigint").alias("control_n"),
        F.col("nv").cast("bigint").alias("variant_n"),
        pc.alias("control_rate"),
        pv.alias("variant_rate"),
        diff.alias("diff"),
        z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
        (diff - half).alias("ci_low"),
        (diff + half).alias("ci_high"),
    )


def ab_revenue_lift_interval(
    assignments: DataFrame, control: str = C.CONTROL, variant: str = C.VARIANT
) -> DataFrame:
    """Mean 14-day revenue lift of the variant over control, its standard error
    and 95% interval, from the sample variances of the two arms.  Values that
    need an arm with fewer than two revenue values are null."""
    rev = F.col("revenue_14d").cast("double")
    one = assignments.agg(
        F.count(_arm(control, rev)).alias("nc"),
        F.avg(_arm(control, rev)).alias("mc"),
        F.var_samp(_arm(control, rev)).alias("vc"),
        F.count(_arm(variant, rev)).alias("nv"),
        F.avg(_arm(variant, rev)).alias("mv"),
        F.var_samp(_arm(variant, rev)).alias("vv"),
    )
    ok_c = F.col("nc") >= 2
    ok_v = F.col("nv") >= 2
    mc = F.when(ok_c, F.col("mc"))
    mv = F.when(ok_v, F.col("mv"))
    se = F.when(ok_c & ok_v, F.sqrt(F.col("vv") / F.col("nv") + F.col("vc") / F.col("nc")))
    lift = mv - mc
    return one.select(
        F.col("nc").cast("bigint").alias("control_n"),
        F.col("nv").cast("bigint").alias("variant_n"),
        mc.alias("control_mean"),
        mv.alias("variant_mean"),
        lift.alias("lift"),
        se.alias("se"),
        (lift - F.lit(Z_95) * se).alias("ci_low"),
        (lift + F.lit(Z_95) * se).alias("ci_high"),
    )


TRAITS = ("country", "acquisition_channel", "initial_segment", "age_band")


def ab_balance_check(assignments: DataFrame, players: DataFrame, control: str = C.CONTROL, variant: str = C.VARIANT) -> DataFrame:
    """Whether the arms are of equal size and alike in who was assigned, as a
    chi-square test for the size and for each trait of the players.

    A player counts once in each arm.  Missing values and unknown players are one
    value of a trait.  All tests are null if an arm is empty.
    """
    arms = assignments.where(F.col("test_group").isin(control, variant)).select("player_id", "test_group").distinct()
    profile = arms.join(players.select("player_id", *TRAITS), "player_id", "left")
    pairs = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS))).alias("p")
    counts = profile.select("test_group", pairs).groupBy("p.trait", "p.value").agg(
        F.count(_arm(control, F.lit(1))).alias("c"), F.count(_arm(variant, F.lit(1))).alias("v")
    )
    trait = Window.partitionBy("trait")
    all_c, all_v = F.sum("c").over(trait), F.sum("v").over(trait)
    # Over two arms, Pearson's statistic has one term for each value of the trait.
    off = F.pow((F.col("c") * F.col("all_v") - F.col("v") * F.col("all_c")).cast("double"), F.lit(2.0))
    tests = counts.withColumn("all_c", all_c).withColumn("all_v", all_v).groupBy("trait", "all_c", "all_v").agg(
        F.sum(F.try_divide(off, (F.col("c") + F.col("v")).cast("double") * F.col("all_c") * F.col("all_v"))).alias("chi_square"),
        (F.count("*") - 1).cast("int").alias("degrees"),
    )
    size = F.try_divide(F.pow((F.col("all_v") - F.col("all_c")).cast("double"), F.lit(2.0)), F.col("all_v") + F.col("all_c"))
    sizes = tests.where(F.col("trait") == TRAITS[0]).select(F.lit("arm_size").alias("trait"), "all_c", "all_v", size.alias("chi_square"), F.lit(1).alias("degrees"))
    named = assignments.sparkSession.createDataFrame([(t,) for t in ("arm_size", *TRAITS)], "trait string")
    filled = (F.col("all_c") > 0) & (F.col("all_v") > 0)
    return named.join(tests.unionByName(sizes).where(filled), "trait", "left").select(
        "trait", "chi_square", "degrees", F.round(chi_square_p(F.col("chi_square"), F.col("degrees")), 6).alias("p_value")
    ).orderBy("trait")


# Reference SQL (DuckDB) stating what the experiment reports return.
def _ab_summary_sql() -> str:
    from playerpulse.functions.rules import sql_round2

    return f"""
SELECT test_group, COUNT(*)::BIGINT AS assigned_players,
       SUM(deposit_converted)::BIGINT AS deposit_conversions,
       {sql_round2('100 * SUM(deposit_converted)', 'COUNT(*)')} AS deposit_conversion_rate_pct,
       SUM(retained_14d)::BIGINT AS retained_14d_players,
       {sql_round2('100 * SUM(retained_14d)', 'COUNT(*)')} AS retention_14d_rate_pct,
       {sql_round2('SUM(revenue_14d) * 100', '100 * COUNT(revenue_14d)')} AS avg_revenue_14d,
       CAST(SUM(revenue_14d) AS DECIMAL(38,2)) AS total_revenue_14d
FROM ab_test_assignments GROUP BY test_group
"""


AB_SUMMARY_SQL = _ab_summary_sql()

ARM_STATS_SQL = """
SELECT test_group, COUNT(*)::BIGINT AS users, SUM(deposit_converted)::BIGINT AS converted,
       CAST(SUM(deposit_converted) AS DOUBLE) / COUNT(*) AS conversion_rate,
       CAST(SUM(revenue_14d) AS DOUBLE) / NULLIF(COUNT(revenue_14d), 0) AS mean_revenue_14d
FROM ab_test_assignments GROUP BY test_group
"""

AB_REVENUE_LIFT_INTERVAL_SQL = """
WITH a AS (
    SELECT COUNT(CASE WHEN test_group = 'Control' THEN revenue_14d END) AS nc,
           AVG(CASE WHEN test_group = 'Control' THEN CAST(revenue_14d AS DOUBLE) END) AS mc,
           VAR_SAMP(CASE WHEN test_group = 'Control' THEN CAST(revenue_14d AS DOUBLE) END) AS vc,
           COUNT(CASE WHEN test_group = 'Variant' THEN revenue_14d END) AS nv,
           AVG(CASE WHEN test_group = 'Variant' THEN CAST(revenue_14d AS DOUBLE) END) AS mv,
           VAR_SAMP(CASE WHEN test_group = 'Variant' THEN CAST(revenue_14d AS DOUBLE) END) AS vv
    FROM ab_test_assignments
), b AS (
    SELECT nc, nv,
           CASE WHEN nc >= 2 THEN mc END AS mc, CASE WHEN nv >= 2 THEN mv END AS mv,
           CASE WHEN nc >= 2 AND nv >= 2 THEN sqrt(vv / nv + vc / nc) END AS se
    FROM a
)
SELECT nc::BIGINT AS control_n, nv::BIGINT AS variant_n, mc AS control_mean, mv AS variant_mean,
       mv - mc AS lift, se, (mv - mc) - 1.959964 * se AS ci_low, (mv - mc) + 1.959964 * se AS ci_high
FROM b
"""
