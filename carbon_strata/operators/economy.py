"""Analysis of emissions versus GDP. Each public function takes a raw panel and reduces it to country-years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import pearson, has_multiple_values
from carbon_strata.functions.periods import decade_of
from carbon_strata.operators.cleaning import country_years, positive_country_years
from carbon_strata.operators.groups import join_summary, rank_within
from carbon_strata.schemas import COUNTRY_KEY, PANEL_KEY

KG_PER_MILLION_TONNES = 1e9

# Two predictors are treated as collinear when 1 - R^2 between them is within this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12

_DECADE_COLUMNS = (*COUNTRY_KEY, "decade", "first_year", "last_year")


def gdp_co2_regression(panel: DataFrame, min_countries: int = 3) -> DataFrame:
    """Fit an OLS regression of log CO2 on log GDP across countries for each year. The slope is an elasticity."""
    log_df = positive_country_years(panel, ["gdp", "co2"]).select(
        "year", F.ln("gdp").alias("x"), F.ln("co2").alias("y")
    )
    slope = F.when(
        has_multiple_values("x"),
        F.when(
            has_multiple_values("y"),
            F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")),
        ).otherwise(0.0),
    )
    regressions = log_df.groupBy("year").agg(
        F.count("*").alias("countries"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        F.pow(pearson(F.col("x"), F.col("y")), 2).alias("r_squared"),
    )
    return regressions.where(F.col("countries") >= min_countries)


def _ntile(rank: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute ``ntile`` from a row's ``rank`` and ``group_size``. Remainder rows go to the earlier tiles."""
    base_size = F.floor(group_size / num_tiles)
    remainder = F.pmod(group_size, F.lit(num_tiles))
    in_large_tile = rank <= remainder * (base_size + 1)
    return F.ceil(
        F.when(in_large_tile, rank / (base_size + 1)).otherwise(
            (rank - remainder) / base_size
        )
    ).cast("int")


def wealth_quintile_efficiency(panel: DataFrame) -> DataFrame:
    """Compute CO2 per capita and per unit of GDP by year and GDP-per-capita quintile (1 is the poorest)."""
    yearly_df = country_years(panel, ["gdp", "population", "co2", "co2_per_capita"])
    per_capita_df = yearly_df.where(
        (F.col("gdp") > 0) & (F.col("population") > 0)
    ).select(
        *PANEL_KEY,
        "gdp",
        "co2",
        "co2_per_capita",
        (F.col("gdp") / F.col("population")).alias("gdp_per_capita"),
    )
    ranked_df = rank_within(per_capita_df, ["year"], ["gdp_per_capita", *COUNTRY_KEY])
    return ranked_df.groupBy(
        "year", _ntile(F.col("place"), F.col("group_size"), 5).alias("quintile")
    ).agg(
        F.count("*").alias("countries"),
        F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
        F.avg("co2_per_capita").alias("avg_co2_per_capita"),
        (KG_PER_MILLION_TONNES * F.sum("co2") / F.sum("gdp")).alias("kg_per_gdp"),
    )


def _decade_endpoints(yearly_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the first- and last-year measures for each country and decade with at least two years of data."""
    decades = yearly_df.groupBy(
        *COUNTRY_KEY, decade_of(F.col("year")).alias("decade")
    ).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.min_by(name, "year").alias(f"first_{name}") for name in measures],
        *[F.max_by(name, "year").alias(f"last_{name}") for name in measures],
    )
    return decades.where(F.col("first_year") < F.col("last_year"))


def growth_decoupling(panel: DataFrame) -> DataFrame:
    """Compute GDP and CO2 growth ratios per country and decade, and classify the type of decoupling."""
    measures = ("gdp", "co2")
    ratios = [
        (F.col(f"last_{name}") / F.col(f"first_{name}")).alias(f"{name}_ratio")
        for name in measures
    ]
    decades = _decade_endpoints(
        positive_country_years(panel, measures), measures
    ).select(*_DECADE_COLUMNS, *ratios)
    decoupling_type = (
        F.when(F.col("gdp_ratio") <= 1, "no_growth")
        .when(F.col("co2_ratio") < 1, "absolute")
        .when(F.col("co2_ratio") < F.col("gdp_ratio"), "relative")
        .otherwise("coupled")
    )
    return decades.withColumn("verdict", decoupling_type)


def decompose_emission_changes(panel: DataFrame) -> DataFrame:
    """Decompose the CO2 change per country and decade into population, wealth and intensity effects.

    CO2 = population * GDP per capita * CO2 per unit of GDP. Weighting each factor's log growth by the
    logarithmic mean of first and last CO2 (the LMDI method) makes the effects sum to the total change.
    """
    measures = ("population", "gdp", "co2")
    decades = _decade_endpoints(positive_country_years(panel, measures), measures)
    pop_growth, gdp_growth, co2_growth = (
        F.ln(F.col(f"last_{name}") / F.col(f"first_{name}")) for name in measures
    )
    co2_change = F.col("last_co2") - F.col("first_co2")
    weight = F.coalesce(F.try_divide(co2_change, co2_growth), "first_co2")
    return decades.select(
        *_DECADE_COLUMNS,
        co2_change.alias("co2_change"),
        (weight * pop_growth).alias("population_effect"),
        (weight * (gdp_growth - pop_growth)).alias("wealth_effect"),
        (weight * (co2_growth - gdp_growth)).alias("intensity_effect"),
    )


def _fit_log_linear_model(train_df: DataFrame) -> tuple[float, float, float] | None:
    """Regress log CO2 on log GDP and log population. Return the intercept and coefficients, or None if not unique.

    MLlib's regression silently returns one of many solutions for collinear input. The normal
    equations need only one pass to compute the centred moments, and make collinearity detectable.
    """
    log_df = train_df.select(
        F.ln("gdp").alias("g"), F.ln("population").alias("p"), F.ln("co2").alias("c")
    )
    moments = log_df.agg(
        (has_multiple_values("g") & has_multiple_values("p")).alias("both_vary"),
        *[F.avg(name).alias(name) for name in "gpc"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("gg", "pp", "gp", "gc", "pc")],
    ).first()
    if not moments.both_vary:
        return None
    determinant = moments.gg * moments.pp - moments.gp * moments.gp
    if determinant <= _COLLINEARITY_TOLERANCE * moments.gg * moments.pp:
        return None
    gdp_coef = (moments.gc * moments.pp - moments.pc * moments.gp) / determinant
    pop_coef = (moments.pc * moments.gg - moments.gc * moments.gp) / determinant
    return moments.c - gdp_coef * moments.g - pop_coef * moments.p, gdp_coef, pop_coef


def co2_from_gdp_model(panel: DataFrame, test_start_year: int = 2010) -> DataFrame:
    """Train on country-years before ``test_start_year`` and compare actual with predicted CO2 on the rest."""
    yearly_df = positive_country_years(panel, ["gdp", "population", "co2"])
    coefficients = _fit_log_linear_model(
        yearly_df.where(F.col("year") < test_start_year)
    )
    intercept, gdp_coef, pop_coef = coefficients or (0.0, 0.0, 0.0)
    prediction = F.exp(
        intercept + gdp_coef * F.ln("gdp") + pop_coef * F.ln("population")
    )
    test_df = yearly_df.where(
        (F.col("year") >= test_start_year) & F.lit(coefficients is not None)
    )
    scored_df = test_df.select(
        *PANEL_KEY,
        "co2",
        prediction.alias("expected_co2"),
        F.try_divide("co2", prediction).alias("ratio"),
    )
    return join_summary(
        scored_df,
        scored_df.agg(F.sqrt(F.avg(F.pow(F.ln("ratio"), 2))).alias("test_rmse")),
        [],
    )
