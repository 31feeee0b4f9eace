"""Estimate the effects of neighborhood, management company and bedrooms on rent per square foot.

The factors are confounded: a company can look expensive because it manages expensive neighborhoods.
All effects are therefore fitted jointly, by ridge regression on log prices with an L2 penalty of 1.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    split,
    xxhash64,
)

from leaselake.functions.rents import has_rent_and_area, price_per_sqft
from leaselake.operators.keyed import null_safe_join
from leaselake.workspace import materialize

FACTORS = ("neighborhood", "management", "unit_beds")

# Convergence tolerance for the residual norm, relative to the norm of the right-hand side.
_TOLERANCE = 1e-12


def fit_premiums(
    history: DataFrame, entries_per_block: int = 1_000_000, max_steps: int = 1000
) -> DataFrame:
    """Return one row per factor level with its rent `multiplier`.

    The normal equations and effects stay distributed regardless of data size. They are solved to a
    fixed relative tolerance by conjugate gradient, using a block Jacobi preconditioner whose blocks
    each fit in one task. Raises RuntimeError if the solver doesn't converge within `max_steps`.
    """
    terms = array(*(concat(lit(f"{factor}="), factor) for factor in FACTORS))
    is_diagonal = col("term") == col("other")
    matrix_df = materialize(
        history.dropna(subset=FACTORS)
        .where(has_rent_and_area())
        .groupBy("id", *FACTORS)
        .agg(avg(log(price_per_sqft())).alias("y"))
        .withColumn("term", explode(terms))
        .withColumn("other", explode(terms))
        .groupBy("term", "other")
        .agg(count("*").alias("n_observations"), F.sum("y").alias("y"))
        .withColumn("entry", col("n_observations") + is_diagonal.cast("int")),
        "equations",
    )
    n_entries, global_mean = matrix_df.agg(
        count("*"), F.sum("y") / F.sum("n_observations")
    ).first()
    rhs = (col("y") - col("n_observations") * global_mean).alias("residual")
    initial_state_df = matrix_df.where(is_diagonal).select(
        "term", "n_observations", rhs
    )
    effects_df = _solve_normal_equations(
        matrix_df, initial_state_df, math.ceil(n_entries / entries_per_block), max_steps
    )

    name_and_value = split("term", "=", 2)
    return effects_df.select(
        name_and_value[0].alias("factor_name"),
        name_and_value[1].alias("factor_value"),
        "n_observations",
        exp("effect").alias("multiplier"),
    )


def _solve_normal_equations(
    matrix_df: DataFrame, state_df: DataFrame, n_blocks: int, max_steps: int
) -> DataFrame:
    """Solve for each term's `effect`, using the initial `residual` as the right-hand side."""
    residual, direction, preconditioned, matvec = map(
        col, ("residual", "direction", "scaled", "image")
    )

    def sum_over_terms(value: Column) -> float:
        return state_df.agg(F.sum(value)).first()[0] or 0.0

    state_df = state_df.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    sq_norm = initial_sq_norm = sum_over_terms(residual * residual)
    rho, n_steps = math.inf, 0
    while not sq_norm <= _TOLERANCE**2 * initial_sq_norm:
        if n_steps == max_steps:
            raise RuntimeError(f"the premiums didn't converge in {max_steps} steps")
        state_df = materialize(
            state_df.join(
                _apply_block_preconditioner(matrix_df, state_df, n_blocks), "term"
            ),
            "effects",
        )
        rho, prev_rho = sum_over_terms(residual * preconditioned), rho
        state_df = state_df.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        matvec_df = (
            null_safe_join(
                matrix_df,
                state_df.select(col("term").alias("other"), direction),
                ["other"],
            )
            .groupBy("term")
            .agg(F.sum(col("entry") * direction).alias("image"))
        )
        state_df = materialize(state_df.join(matvec_df, "term"), "effects")
        step_size = rho / sum_over_terms(direction * matvec)
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state_df = state_df.withColumns(updates).drop("scaled", "image")
        sq_norm = sum_over_terms(residual * residual)
        n_steps = n_steps + 1
    return state_df


def _apply_block_preconditioner(
    matrix_df: DataFrame, state_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Solve the block-diagonal system to get each term's preconditioned residual, `scaled`."""

    def assign_block(term_col: str) -> Column:
        return pmod(xxhash64(term_col), lit(n_blocks))

    def solve_block(entries_pdf: pd.DataFrame, terms_pdf: pd.DataFrame) -> pd.DataFrame:
        row_idx, col_idx = (
            pd.Index(terms_pdf.term).get_indexer(entries_pdf[col_name])
            for col_name in ("row", "other")
        )
        values = entries_pdf.entry.to_numpy()
        residual = terms_pdf.residual.to_numpy()
        diagonal = np.bincount(row_idx, values * (row_idx == col_idx))
        solution = np.zeros(len(terms_pdf))
        direction = residual / diagonal
        rho = initial_rho = residual @ direction
        while rho > (_TOLERANCE / 1000) ** 2 * initial_rho:
            matvec = np.bincount(row_idx, values * direction[col_idx])
            step_size = rho / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            rho, prev_rho = residual @ (residual / diagonal), rho
            direction = residual / diagonal + rho / prev_rho * direction
        return pd.DataFrame({"term": terms_pdf.term, "scaled": solution})

    block_diagonal_df = matrix_df.where(assign_block("term") == assign_block("other"))
    entries_df = block_diagonal_df.select(
        assign_block("term"), "term", "other", "entry"
    )
    terms_df = state_df.select(assign_block("term").alias("block"), "term", "residual")
    grouped_entries = entries_df.toDF("block", "row", "other", "entry").groupBy("block")
    return grouped_entries.cogroup(terms_df.groupBy("block")).applyInPandas(
        solve_block, "term string, scaled double"
    )
