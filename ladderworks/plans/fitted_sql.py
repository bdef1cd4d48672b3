"""DuckDB reference SQL for the only query in ``fitted`` with a closed-form solution."""

from ladderworks.plans.shared_sql import all_finite

# Ordinary least squares with three features, solved by Cramer's rule on the covariance matrix.
IMPACT_WEIGHTS_FIT = f"""
    WITH rates AS (
        SELECT kills / matches AS k, assists / matches AS a, damage / 1000 / matches AS d, tier_rank::DOUBLE AS y
        FROM player_stats JOIN tier_ladder USING (tier)
        WHERE {all_finite("kills", "assists", "damage", "matches")} AND matches >= 10),
    moments AS (
        SELECT count(*) AS players, avg(k) AS mk, avg(a) AS ma, avg(d) AS md, avg(y) AS my,
               var_pop(k) AS kk, var_pop(a) AS aa, var_pop(d) AS dd, var_pop(y) AS yy,
               covar_pop(k, a) AS ka, covar_pop(k, d) AS kd, covar_pop(a, d) AS ad,
               covar_pop(k, y) AS ky, covar_pop(a, y) AS ay, covar_pop(d, y) AS dy,
               pow(corr(y, 0.4 * k + 0.3 * a + 0.3 * d), 2) AS preset
        FROM rates),
    solvable AS (
        SELECT *, kk * (aa * dd - ad * ad) - ka * (ka * dd - ad * kd) + kd * (ka * ad - aa * kd) AS volume,
               if(volume > 1e-11 * kk * aa * dd AND yy > 0, volume, NULL) AS det
        FROM moments),
    solved AS (
        SELECT *, (ky * (aa * dd - ad * ad) - ka * (ay * dd - ad * dy) + kd * (ay * ad - aa * dy)) / det AS wk,
               (kk * (ay * dd - ad * dy) - ky * (ka * dd - ad * kd) + kd * (ka * dy - ay * kd)) / det AS wa,
               (kk * (aa * dy - ay * ad) - ka * (ka * dy - ay * kd) + ky * (ka * ad - aa * kd)) / det AS wd
        FROM solvable)
    SELECT players, my - wk * mk - wa * ma - wd * md AS intercept, wk AS kills_weight, wa AS assists_weight,
           wd AS damage_weight, (wk * ky + wa * ay + wd * dy) / yy AS r_squared,
           if(det IS NULL, NULL, preset) AS preset_r_squared
    FROM solved"""
