"""Decision policy from expected loss (EL = PD x LGD x EAD).

Sweeps over thresholds run on :func:`~creditspark.operators.curves.threshold_table`
(one aggregation, however many thresholds).  A row is *approved* at threshold
``t`` when ``p < t``.  Scored rows have columns ``p`` and ``y`` and, for the
fairness variants, the group columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions.grids import COST_GRID, FAIRNESS_GRID, POLICY_PAIR_GRID, even_grid
from creditspark.operators.curves import threshold_table
from creditspark.session import materialize

LGD = 0.45
EAD = 1.0
REVIEW_COST = 0.02
REVIEW_APPROVAL_RATE = 0.35
MIN_APPROVAL_RATE = 0.35
MAX_BAD_RATE = 0.12
MIN_GROUP_SIZE = 100
MIN_DISPARATE_IMPACT = 0.8
FAIRNESS_COLUMNS = ["CODE_GENDER", "NAME_FAMILY_STATUS", "NAME_INCOME_TYPE", "NAME_HOUSING_TYPE"]
LGD_ASSUMPTIONS = (0.35, 0.45, 0.60)

POLICY_COLUMNS = ["auto_approve_threshold", "manual_review_threshold", "total_approval_rate",
                  "portfolio_bad_rate", "total_policy_cost", "operational_review_cost",
                  "auto_approved_count", "manual_reviewed_count"]


def expected_loss_expr(p="p", lgd: float = LGD, ead=EAD):
    p = F.col(p) if isinstance(p, str) else p
    ead = F.col(ead) if isinstance(ead, str) else F.lit(float(ead))
    return p * F.lit(float(lgd)) * ead


def _el_sums(lgd, ead):
    return {"bad": F.col("y").cast("long"), "el": expected_loss_expr("p", lgd, ead)}


def policy_frontier(scored: DataFrame, lgd: float = LGD, ead: float = EAD, by=None,
                    grid=None) -> DataFrame:
    """Approval rate, bad rate and portfolio losses of single-threshold policies;
    thresholds approving nobody are left out."""
    by = list(by or [])
    grid = grid or even_grid(*COST_GRID)
    tt = threshold_table(scored, by, grid, sums=_el_sums(lgd, ead))
    n = F.col("n_below").cast("double")
    return (tt.where(F.col("n_below") > 0)
            .select(*by, "threshold", (n / F.col("n_total")).alias("approval_rate"),
                    (F.col("bad_below") / n).alias("bad_rate"),
                    F.col("el_below").alias("expected_portfolio_loss"),
                    (F.col("bad_below") * F.lit(float(lgd)) * F.lit(float(ead))).alias("actual_portfolio_loss")))


def _grid_pairs(tt: DataFrame, by: list[str], fields: list[str]) -> DataFrame:
    """All grid pairs (a, r) with a < r within each group, as structs ``a`` and ``r``.

    The group's grid entries are gathered into one small array (40 entries)
    and paired inside it, so the threshold table is computed once rather than
    once per side of a self-join.
    """
    g = tt.groupBy(*by).agg(F.collect_list(F.struct("i", *fields)).alias("_g"))
    firsts = g.select(*by, F.explode("_g").alias("a"), "_g")
    return firsts.select(*by, "a", F.explode(F.filter("_g", lambda r: r["i"] > F.col("a")["i"])).alias("r"))


def _pair_table(tt: DataFrame, by: list[str], review_approval_rate: float) -> DataFrame:
    """All grid pairs ta < tr with approved (cnt_a), reviewed (cnt_r) and
    k_rev = floor(cnt_r x review approval rate)."""
    pairs = _grid_pairs(tt, by, ["threshold", "n_below", "bad_below", "el_below", "n_total"])
    a, r = F.col("a"), F.col("r")
    cnt_r = r["n_below"] - a["n_below"]
    return pairs.select(*by, a["threshold"].alias("ta"), r["threshold"].alias("tr"),
                        a["n_below"].alias("cnt_a"), a["bad_below"].alias("bad_a"), a["el_below"].alias("el_a"),
                        a["n_total"].alias("n_total"), cnt_r.alias("cnt_r"),
                        (r["bad_below"] - a["bad_below"]).alias("bad_r"),
                        (r["el_below"] - a["el_below"]).alias("el_r"),
                        F.floor(cnt_r.cast("double") * F.lit(float(review_approval_rate))).cast("long")
                        .alias("k_rev"))


def _evaluate_pairs(pairs: DataFrame, review_cost: float) -> DataFrame:
    na, nr, k = F.col("cnt_a"), F.col("cnt_r"), F.col("k_rev")
    approved = (na + k).cast("double")
    bad_rate_r = F.when(nr > 0, F.col("bad_r") / nr.cast("double")).otherwise(0.0)
    mean_el_r = F.when(nr > 0, F.col("el_r") / nr.cast("double")).otherwise(0.0)
    return (pairs.where((na + k) > 0)
            .withColumn("total_approval_rate", approved / F.col("n_total"))
            .withColumn("portfolio_bad_rate", (F.col("bad_a") + k * bad_rate_r) / approved)
            .withColumn("operational_review_cost", nr * F.lit(float(review_cost)))
            .withColumn("total_policy_cost", F.col("el_a") + k * mean_el_r + F.col("operational_review_cost")))


def _cheapest(cands: DataFrame, by: list[str]) -> DataFrame:
    order = [F.col("total_policy_cost").asc(), F.col("ta").asc(), F.col("tr").asc()]
    out = cands.select(*by, F.col("ta").alias("auto_approve_threshold"),
                       F.col("tr").alias("manual_review_threshold"), "total_approval_rate",
                       "portfolio_bad_rate", "total_policy_cost", "operational_review_cost",
                       F.col("cnt_a").alias("auto_approved_count"), F.col("cnt_r").alias("manual_reviewed_count"),
                       "ta", "tr")
    if not by:
        return out.orderBy(*order).limit(1).drop("ta", "tr")
    w = Window.partitionBy(*by).orderBy(*order)
    return out.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk", "ta", "tr")


def _cheapest_feasible(tt: DataFrame, by: list[str], review_cost: float, review_approval_rate: float,
                       min_approval_rate: float, max_bad_rate: float) -> DataFrame:
    """The cheapest pair of each group that approves enough applicants and few enough bad ones."""
    cands = _evaluate_pairs(_pair_table(tt, by, review_approval_rate), review_cost)
    return _cheapest(cands.where((F.col("total_approval_rate") >= min_approval_rate)
                                 & (F.col("portfolio_bad_rate") <= max_bad_rate)), by)


def dual_threshold_policy(scored: DataFrame, lgd: float = LGD, ead: float = EAD,
                          review_cost_per_applicant: float = REVIEW_COST,
                          review_approval_rate: float = REVIEW_APPROVAL_RATE,
                          min_approval_rate: float = MIN_APPROVAL_RATE, max_bad_rate: float = MAX_BAD_RATE,
                          by=None, grid=None) -> DataFrame:
    """The cheapest feasible (approve, review) threshold pair; no row if none is feasible.

    Below ``a`` approves; ``a <= p < r`` goes to manual review, where a share
    ``review_approval_rate`` (floored) is approved at the band's average
    default rate and EL, and each reviewed applicant costs
    ``review_cost_per_applicant``.
    """
    by = list(by or [])
    grid = grid or even_grid(*POLICY_PAIR_GRID)
    tt = threshold_table(scored, by, grid, sums=_el_sums(lgd, ead))
    return _cheapest_feasible(tt, by, review_cost_per_applicant, review_approval_rate, min_approval_rate, max_bad_rate)


def policy_backtest(scored: DataFrame, period: str, lgd: float = LGD, ead: float = EAD,
                    review_cost_per_applicant: float = REVIEW_COST, review_approval_rate: float = REVIEW_APPROVAL_RATE,
                    min_approval_rate: float = MIN_APPROVAL_RATE, max_bad_rate: float = MAX_BAD_RATE, grid=None) -> DataFrame:
    """Would the policy chosen on all earlier periods have kept its limits in each period?

    One row per value of ``period`` but the first.  The thresholds are the
    :func:`dual_threshold_policy` of the earlier periods, the rates are what they
    give on the period's own rows.  All but ``period`` and ``applicant_count``
    are null where no pair was feasible.

    Rows are counted once, by period and threshold; everything else adds up
    those few counts.  Later periods never change an earlier row.
    """
    grid = grid or even_grid(*POLICY_PAIR_GRID)
    own = materialize(threshold_table(scored, [period], grid, sums=_el_sums(lgd, ead)))
    before = Window.partitionBy("i").orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    totals = ["n_below", "bad_below", "el_below", "n_total"]
    earlier = own.select(period, "i", "threshold", *(F.sum(c).over(before).alias(c) for c in totals)).where("n_total is not null")
    chosen = _cheapest_feasible(earlier, [period], review_cost_per_applicant, review_approval_rate, min_approval_rate,
                                max_bad_rate).select(period, "auto_approve_threshold", "manual_review_threshold")
    at = lambda name, threshold: own.select(period, F.col("threshold").alias(threshold), F.struct(*totals).alias(name))
    a, r = F.col("a"), F.col("r")
    reviewed = r["n_below"] - a["n_below"]
    taken = F.floor(reviewed * F.lit(float(review_approval_rate))).cast("long")
    approved = (a["n_below"] + taken).cast("double")
    bad = a["bad_below"] + taken * F.coalesce(F.try_divide(r["bad_below"] - a["bad_below"], reviewed), F.lit(0.0))
    rates = (chosen.join(at("a", "auto_approve_threshold"), [period, "auto_approve_threshold"])
             .join(at("r", "manual_review_threshold"), [period, "manual_review_threshold"])
             .select(period, "auto_approve_threshold", "manual_review_threshold", (approved / a["n_total"]).alias("approval_rate"),
                     F.try_divide(bad, approved).alias("bad_rate")))
    sizes = earlier.where("i = 0").select(period).join(own.where("i = 0").select(period, F.col("n_total").alias("applicant_count")), period)
    kept = (F.col("approval_rate") >= min_approval_rate) & F.coalesce(F.col("bad_rate") <= max_bad_rate, F.lit(False))
    return sizes.join(rates, period, "left").select(
        period, "auto_approve_threshold", "manual_review_threshold", "applicant_count", "approval_rate", "bad_rate",
        F.when(F.col("approval_rate").isNotNull(), kept).alias("within_limits"))


def _unpivot_groups(scored: DataFrame, group_columns: list[str], keep_null: bool,
                    null_label: str = "nan") -> DataFrame:
    cols = [c for c in group_columns if c in scored.columns]
    rest = [c for c in scored.columns if c not in cols]
    arr = F.array(*[F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value"))
                    for c in cols])
    long = scored.select(*rest, F.inline(arr))
    if keep_null:
        return long.withColumn("group_value", F.coalesce("group_value", F.lit(null_label)))
    return long.where(F.col("group_value").isNotNull())


def fair_dual_threshold_policy(scored: DataFrame, group_columns=None, lgd: float = LGD, ead: float = EAD,
                               review_cost_per_applicant: float = REVIEW_COST,
                               review_approval_rate: float = REVIEW_APPROVAL_RATE,
                               min_approval_rate: float = MIN_APPROVAL_RATE, max_bad_rate: float = MAX_BAD_RATE,
                               min_disparate_impact: float = MIN_DISPARATE_IMPACT,
                               min_group_size: int = MIN_GROUP_SIZE, grid=None) -> DataFrame:
    """:func:`dual_threshold_policy` that also rejects a pair when any group of at
    least ``min_group_size`` rows has disparate impact below the floor.

    Group rate = (A_g + rho x R_g) / n_g (unfloored); DI = group rate /
    max(overall approval, 1e-6).  NULL group values form no group.
    """
    group_columns = list(group_columns or FAIRNESS_COLUMNS)
    grid = grid or even_grid(*POLICY_PAIR_GRID)
    tt = threshold_table(scored, [], grid, sums=_el_sums(lgd, ead))
    cands = _evaluate_pairs(_pair_table(tt, [], review_approval_rate), review_cost_per_applicant)
    feasible = cands.where((F.col("total_approval_rate") >= min_approval_rate)
                           & (F.col("portfolio_bad_rate") <= max_bad_rate))
    gkeys = ["group_column", "group_value"]
    groups = _unpivot_groups(scored, group_columns, keep_null=False)
    gt = threshold_table(groups, gkeys, grid).where(F.col("n_total") >= min_group_size)
    gpairs = _grid_pairs(gt, gkeys, ["threshold", "n_below", "n_total"]).select(
        *gkeys, F.col("a.threshold").alias("ta"), F.col("r.threshold").alias("tr"),
        F.col("a.n_below").alias("g_below_a"), F.col("r.n_below").alias("g_below_r"), F.col("a.n_total").alias("n_total"))
    # Candidate pairs are at most 780 rows: broadcast them onto the group pairs.
    g_rate = ((F.col("g_below_a") + F.lit(float(review_approval_rate)) * (F.col("g_below_r") - F.col("g_below_a")))
              / F.col("n_total"))
    di = (gpairs.join(F.broadcast(feasible.select("ta", "tr", "total_approval_rate")), on=["ta", "tr"])
          .select("ta", "tr", (g_rate / F.greatest(F.col("total_approval_rate"), F.lit(1e-6))).alias("di"))
          .groupBy("ta", "tr").agg(F.min("di").alias("min_di")))
    fair = (feasible.join(di, on=["ta", "tr"], how="left")
            .where(F.col("min_di").isNull() | (F.col("min_di") >= min_disparate_impact)))
    return _cheapest(fair, [])


def fairness_tradeoff(scored: DataFrame, group_columns=None, lgd: float = LGD, ead: float = EAD,
                      min_group_size: int = MIN_GROUP_SIZE, grid=None) -> DataFrame:
    """Expected loss, approval rate and the worst group's disparate impact
    (capped at 1) per approval threshold; every threshold is kept."""
    group_columns = list(group_columns or FAIRNESS_COLUMNS)
    grid = grid or even_grid(*FAIRNESS_GRID)
    tt = threshold_table(scored, [], grid, sums={"el": expected_loss_expr("p", lgd, ead)})
    overall = tt.select("i", "threshold", F.col("el_below").alias("expected_portfolio_loss"),
                        (F.col("n_below") / F.col("n_total")).alias("overall_approval_rate"))
    gkeys = ["group_column", "group_value"]
    groups = _unpivot_groups(scored, group_columns, keep_null=False)
    gt = (threshold_table(groups, gkeys, grid).where(F.col("n_total") >= min_group_size)
          .select("i", (F.col("n_below") / F.col("n_total")).alias("g_rate")))
    worst = (gt.join(F.broadcast(overall.select("i", "overall_approval_rate")), on="i")
             .groupBy("i").agg(F.min(F.col("g_rate") / F.greatest(F.col("overall_approval_rate"), F.lit(1e-6)))
                              .alias("_min_di")))
    return (overall.join(worst, on="i", how="left")
            .select("threshold", "expected_portfolio_loss", "overall_approval_rate",
                    F.least(F.lit(1.0), F.coalesce(F.col("_min_di"), F.lit(1.0))).alias("min_disparate_impact")))


def lgd_sensitivity(scored: DataFrame, lgd_assumptions=LGD_ASSUMPTIONS, ead: float = EAD,
                    policy_threshold: float = 0.15, base_lgd: float = 0.45) -> DataFrame:
    """Portfolio expected and actual loss of approved rows under several LGDs."""
    lgds = [float(x) for x in lgd_assumptions]
    approved = scored.where(F.col("p") < policy_threshold)
    sums = approved.agg(F.count("*").alias("approved_count"),
                        *[F.sum(expected_loss_expr("p", g, ead)).alias(f"el{i}") for i, g in enumerate(lgds)],
                        F.sum(expected_loss_expr("p", base_lgd, ead)).alias("el_base"),
                        *[F.sum(F.col("y") * F.lit(g) * F.lit(float(ead))).alias(f"al{i}")
                          for i, g in enumerate(lgds)])
    rows = F.array(*[F.struct(F.lit(g).alias("lgd_assumption"), F.col(f"el{i}").alias("expected_portfolio_loss"),
                              F.col(f"al{i}").cast("double").alias("actual_portfolio_loss"))
                     for i, g in enumerate(lgds)])
    return (sums.where(F.col("approved_count") > 0)
            .select("approved_count", "el_base", F.inline(rows))
            .select("lgd_assumption", F.lit(float(ead)).alias("ead_assumption"),
                    F.lit(float(policy_threshold)).alias("policy_threshold"), "approved_count",
                    "expected_portfolio_loss", "actual_portfolio_loss",
                    (F.col("expected_portfolio_loss") - F.col("el_base")).alias("el_variance_vs_lgd_0_45_base")))


def policy_bands(scored: DataFrame, policy: DataFrame) -> DataFrame:
    """The three tiers of a chosen (approve, review) policy with size and default rate."""
    pol = policy.select(F.col("auto_approve_threshold").alias("ta"), F.col("manual_review_threshold").alias("tr"))
    p = F.col("p")
    tier = (F.when(p < F.col("ta"), F.lit(0)).when(p < F.col("tr"), F.lit(1)).otherwise(F.lit(2)))
    # The policy is a single row, so this is a broadcast cross join.
    counts = (scored.crossJoin(F.broadcast(pol)).groupBy("ta", "tr")
              .agg(*[F.count_if(tier == k).alias(f"n{k}") for k in range(3)],
                   *[F.sum(F.when(tier == k, F.col("y"))).alias(f"b{k}") for k in range(3)],
                   F.count("*").alias("n")))
    bands = F.array(
        F.struct(F.lit("AUTO_APPROVE").alias("tier"), F.lit(0.0).alias("lower_pd"), F.col("ta").alias("upper_pd"),
                 F.col("n0").alias("cnt"), F.col("b0").alias("bad")),
        F.struct(F.lit("MANUAL_REVIEW").alias("tier"), F.col("ta").alias("lower_pd"), F.col("tr").alias("upper_pd"),
                 F.col("n1").alias("cnt"), F.col("b1").alias("bad")),
        F.struct(F.lit("AUTO_DECLINE").alias("tier"), F.col("tr").alias("lower_pd"), F.lit(1.0).alias("upper_pd"),
                 F.col("n2").alias("cnt"), F.col("b2").alias("bad")))
    # An empty scored table still yields the three bands when a policy exists.
    full = pol.join(counts, on=["ta", "tr"], how="left").na.fill(0, ["n", "n0", "n1", "n2"])
    return full.select("n", F.inline(bands)).select(
        "tier", "lower_pd", "upper_pd", F.col("cnt").cast("long").alias("applicant_count"),
        F.when(F.col("cnt") > 0, F.col("bad") / F.col("cnt").cast("double")).alias("default_rate"),
        F.when(F.col("n") > 0, F.col("cnt") / F.col("n").cast("double")).otherwise(0.0).alias("share"))
