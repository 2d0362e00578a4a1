"""DuckDB SQL reference queries for the jobs in ``diffusion``."""

from limnery.plans.shared_sql import is_finite_sql

_SCHEDULE = """(
    SELECT timestep, beta, product(1 - beta) OVER (ORDER BY timestep) AS alpha_bar
    FROM (SELECT range::INT AS timestep, 1e-4 + 1.99e-2 * range / 999 AS beta FROM range(1000))
)"""

# Compare lengths by subtraction: DuckDB would treat a direct equality as a join key and join on it first.
_POINTS = f"""(
    SELECT *, sqrt(alpha_bar) * 0.18215 * mean + sqrt(1 - alpha_bar) * y AS x
    FROM (
        SELECT output_id, image_id, timestep, alpha_bar,
            generate_subscripts(noise, 1) AS slot, unnest(latent_mean)::DOUBLE AS mean, unnest(noise)::DOUBLE AS y
        FROM (SELECT DISTINCT * FROM denoiser_outputs)
        JOIN (SELECT DISTINCT caption_id, image_id FROM caption_records) USING (caption_id)
        JOIN image_latents USING (image_id)
        JOIN {_SCHEDULE} USING (timestep)
        WHERE {is_finite_sql("noise")} AND {is_finite_sql("latent_mean")} AND len(noise) - len(latent_mean) = 0
    )
)"""

NOISE_SCHEDULE_SQL = f"""
SELECT timestep, beta, alpha_bar, count(DISTINCT output_id) AS draws
FROM {_SCHEDULE} LEFT JOIN denoiser_outputs USING (timestep)
GROUP BY ALL
"""

REPLAYED_LATENTS_SQL = f"""
SELECT output_id, image_id, timestep, list(x ORDER BY slot) AS noisy FROM {_POINTS} GROUP BY ALL
"""

LINEAR_DENOISER_SQL = f"""
WITH points AS MATERIALIZED (SELECT (timestep // 100 * 100)::INT AS timestep_from, x, y FROM {_POINTS}),
lines AS (
    SELECT timestep_from, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points
    GROUP BY timestep_from
)
SELECT timestep_from, count(*) AS points, slope, intercept, avg((slope * x + intercept - y) ** 2) AS mse
FROM points JOIN lines USING (timestep_from)
GROUP BY ALL
"""
