"""Bull, bear and neutral sector regimes, inferred with a hidden Markov model (HMM) fitted by Baum-Welch.

Each observation is the mean return, volume and sentiment of a sector's tickers in one minute, standardized
per sector. Emission parameters are shared by all sectors; each sector has its own transition matrix.
A sector's history is one sequence, stored as one segment per date. Tasks first reduce each segment to a 3 x 3
transfer matrix, from which the forward and backward messages at the segment boundaries are derived. They then
run the forward-backward algorithm within each segment, and Spark sums the expected counts per sector.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    log1p,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickmood.functions.clock import epoch_minute, from_epoch_minute
from tickmood.functions.statistics import clamp, has_multiple_values
from tickmood.operators.joins import join_lookup
from tickmood.operators.series import MinuteBlocks
from tickmood.plans.serving import with_sector
from tickmood.plans.signals import minute_log_return
from tickmood.schemas import DOUBLE, LONG, STRING, build_schema
from tickmood.sources.datasets import read_minutes, read_table
from tickmood.sources.files import HadoopPath
from tickmood.sources.scratch import materialize, new_scratch_path, create_small_df

log = logging.getLogger(__name__)

REGIMES = ("bear", "neutral", "bull")
SIGNALS = ("move", "volume", "sentiment")

_TRANSITION_COLUMNS = [
    f"{source}_to_{target}" for source in REGIMES for target in REGIMES
]
_POSTERIORS_SCHEMA = build_schema(
    sector=STRING,
    minute=LONG,
    **dict.fromkeys([*SIGNALS, *REGIMES, *_TRANSITION_COLUMNS], DOUBLE),
)

# Clipping bounds for ticker returns and standardized signals, to limit the effect of misquoted prices.
_MOST_RETURN, _MOST_DEVIATIONS = 0.05, 4.0
_MIN_VARIANCE = 0.05
# The initial parameters also act as a prior with a weight of _PRIOR_MINUTES observations.
_INITIAL_MEANS = np.array([[-0.8, 0.5, -1.0], [0.0, -0.5, 0.0], [0.8, 0.0, 1.0]])
_INITIAL_TRANSITIONS = 0.85 * np.eye(3) + 0.05
_PRIOR_MINUTES = 3.0
_CHAIN_BATCH_SIZE = 256


@dataclass(frozen=True)
class RegimeModel:
    """Emission ``means`` and ``variances`` by regime and signal, and per-minute transitions ``switching[sector][from, to]``."""

    means: np.ndarray
    variances: np.ndarray
    switching: dict[str, np.ndarray]
    converged: bool = False

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, path).write_text(
            json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        params = json.loads(HadoopPath(spark, path).read_text())
        transitions = {
            sector: np.array(matrix) for sector, matrix in params["switching"].items()
        }
        return cls(
            np.array(params["means"]),
            np.array(params["variances"]),
            transitions,
            params["converged"],
        )


def build_sector_sequences(minutes_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return one row per sector and date, with minutes and signals as arrays of at most 1,440 elements.

    Missing signals are NaN. ``previous`` is the sector's last minute before that date, or the date's first
    minute if there is none.
    """
    blocks = MinuteBlocks(minutes_df, before=1)
    returns_df = blocks.without_margins(
        blocks.rows.withColumn("move", minute_log_return(blocks))
    )
    observations_df = materialize(
        with_sector(returns_df, assets_df)
        .groupBy("sector", "window_start")
        .agg(
            avg(clamp(col("move"), -_MOST_RETURN, _MOST_RETURN)).alias("move"),
            avg(log1p("rvol")).alias("volume"),
            avg("combined_sentiment").alias("sentiment"),
        )
    )
    sector_stats_df = observations_df.groupBy("sector").agg(
        *(avg(name).alias(f"mean_{name}") for name in SIGNALS),
        *(
            when(has_multiple_values(name), stddev_pop(name)).alias(f"spread_{name}")
            for name in SIGNALS
        ),
    )
    z_scores = {
        name: try_divide(col(name) - col(f"mean_{name}"), f"spread_{name}")
        for name in SIGNALS
    }
    observation = struct(
        epoch_minute("window_start").alias("minute"),
        *(
            coalesce(
                clamp(z_score, -_MOST_DEVIATIONS, _MOST_DEVIATIONS), lit(float("nan"))
            ).alias(name)
            for name, z_score in z_scores.items()
        ),
    )
    by_sector_date = join_lookup(observations_df, sector_stats_df, ["sector"]).groupBy(
        "sector", col("window_start").cast("date")
    )
    sequences_df = by_sector_date.agg(
        sort_array(collect_list(observation)).alias("steps")
    )
    sequences_df = sequences_df.select(
        "sector", *(f"steps.{name}" for name in ("minute", *SIGNALS))
    )
    bounds_df = observations_df.groupBy("sector", col("window_start").cast("date")).agg(
        epoch_minute(F.min("window_start")).alias("first"),
        epoch_minute(F.max("window_start")).alias("last"),
    )
    previous_minute = coalesce(
        lag("last").over(Window.partitionBy("sector").orderBy("first")), "first"
    )
    previous_minutes_df = bounds_df.select(
        "sector", "first", previous_minute.alias("previous")
    )
    return sequences_df.withColumn("first", col("minute")[0]).join(
        previous_minutes_df, ["sector", "first"]
    )


def compute_posteriors(sequences_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the signals and the regime and transition posteriors per sector and minute, given the full history.

    A gap of k minutes is modeled as k transitions. Only transitions between adjacent minutes are counted.
    """
    boundaries = _compute_segment_boundaries(sequences_df, model)
    columns = _POSTERIORS_SCHEMA.names

    def forward_backward(
        segments_pdf: pd.DataFrame, valid_mask, adjacent_mask, signals, step_matrices
    ) -> pd.DataFrame:
        def normalize(
            weights: np.ndarray, axis: int | tuple[int, int] = -1
        ) -> np.ndarray:
            return weights / weights.sum(axis=axis, keepdims=True)

        alpha, beta = np.empty((2, *step_matrices.shape[:3]))
        alpha[:, 0], beta[:, -1] = np.stack(
            [
                boundaries[key]
                for key in zip(segments_pdf["sector"], segments_pdf["first"])
            ],
            axis=1,
        )
        for t in range(1, valid_mask.shape[1]):
            alpha[:, t] = normalize(
                np.einsum("ci,cij->cj", alpha[:, t - 1], step_matrices[:, t - 1])
            )
            beta[:, -t - 1] = normalize(
                np.einsum("cij,cj->ci", step_matrices[:, -t], beta[:, -t])
            )
        transition_posteriors = normalize(
            alpha[..., None] * step_matrices * beta[:, :, None], (2, 3)
        )[valid_mask]
        transition_counts = (
            transition_posteriors.reshape(-1, 9) * adjacent_mask[valid_mask][:, None]
        )
        posteriors_pdf = pd.DataFrame(
            np.hstack(
                [
                    signals[valid_mask],
                    transition_posteriors.sum(axis=1),
                    transition_counts,
                ]
            ),
            columns=columns[2:],
        )
        sectors = np.repeat(segments_pdf["sector"].to_numpy(), valid_mask.sum(axis=1))
        return posteriors_pdf.assign(
            sector=sectors, minute=np.concatenate(segments_pdf["minute"].to_list())
        )[columns]

    return _map_segments(
        sequences_df, model, forward_backward, _POSTERIORS_SCHEMA.toDDL()
    )


def _compute_segment_boundaries(
    sequences_df: DataFrame, model: RegimeModel
) -> dict[tuple[str, int], np.ndarray]:
    """Return the forward message just before each segment and the backward message at its end.

    Collects nine values per segment to the driver.
    """

    def compute_transfer_matrices(
        segments_pdf: pd.DataFrame, valid_mask, adjacent_mask, signals, step_matrices
    ) -> pd.DataFrame:
        transfer = step_matrices[:, 0]
        for t in range(1, valid_mask.shape[1]):
            transfer = (
                transfer
                @ step_matrices[:, t]
                / transfer.sum(axis=(1, 2), keepdims=True)
            )
        return segments_pdf[["sector", "first"]].assign(
            whole=list(transfer.reshape(-1, 9))
        )

    segments = _map_segments(
        sequences_df,
        model,
        compute_transfer_matrices,
        "sector string, first long, whole array<double>",
    ).collect()
    segments = sorted(
        (sector, first_minute, np.reshape(transfer, (3, 3)))
        for sector, first_minute, transfer in segments
    )
    boundaries = {
        (sector, first_minute): np.empty((2, 3)) for sector, first_minute, _ in segments
    }
    for direction, ordered_segments in enumerate([segments, reversed(segments)]):
        message_by_sector = {}
        for sector, first_minute, transfer in ordered_segments:
            boundaries[sector, first_minute][direction] = message = (
                message_by_sector.get(sector, np.full(3, 1 / 3))
            )
            message = transfer @ message if direction else message @ transfer
            message_by_sector[sector] = message / message.sum()
    return boundaries


def _map_segments(
    sequences_df: DataFrame,
    model: RegimeModel,
    func: Callable[..., pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to segments padded to equal length, with each minute's emission-weighted transition matrix."""
    means = model.means
    variances = model.variances
    transitions = model.switching
    default_transitions = _INITIAL_TRANSITIONS

    def build_padded_arrays(segments_pdf: pd.DataFrame) -> tuple[np.ndarray, ...]:
        lengths = segments_pdf["minute"].map(len).to_numpy()
        valid_mask = np.arange(lengths.max()) < lengths[:, None]
        minutes = np.zeros(valid_mask.shape, np.int64)
        signals = np.full((*valid_mask.shape, 3), np.nan)
        minutes[valid_mask] = np.concatenate(segments_pdf["minute"].to_list())
        signals[valid_mask] = np.column_stack(
            [np.concatenate(segments_pdf[name].to_list()) for name in SIGNALS]
        )
        gaps = (
            np.diff(minutes, prepend=segments_pdf["previous"].to_numpy()[:, None])
            * valid_mask
        )
        transition_matrices = np.stack(
            [
                transitions.get(sector, default_transitions)
                for sector in segments_pdf["sector"]
            ]
        )
        step_matrices = np.empty((*valid_mask.shape, 3, 3))
        for gap in np.unique(gaps):
            segment_idx, step_idx = np.nonzero(gaps == gap)
            step_matrices[segment_idx, step_idx] = np.linalg.matrix_power(
                transition_matrices, gap
            )[segment_idx]
        log_likelihood = -0.5 * np.nansum(
            (signals[:, :, None] - means) ** 2 / variances + np.log(variances), axis=3
        )
        return (
            valid_mask,
            gaps == 1,
            signals,
            step_matrices
            * np.exp(log_likelihood - log_likelihood.max(axis=2, keepdims=True))[
                :, :, None
            ],
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _CHAIN_BATCH_SIZE):
                segments_pdf = batch.iloc[start : start + _CHAIN_BATCH_SIZE]
                yield func(segments_pdf, *build_padded_arrays(segments_pdf))

    return sequences_df.mapInPandas(process_partition, schema)


def fit_regimes(
    sequences_df: DataFrame, max_iterations: int = 100, tolerance: float = 0.01
) -> RegimeModel:
    """Run Baum-Welch until every mean changes by less than ``tolerance`` standard deviations.

    The model's ``converged`` flag indicates whether this happened within ``max_iterations``.
    """
    moment_sums = [
        coalesce(F.sum(col(regime) * F.pow(signal, power)), lit(0.0))
        for power, regime, signal in product(range(3), REGIMES, SIGNALS)
    ]
    sufficient_stats = array(*moment_sums).alias("moments"), array(
        *map(F.sum, _TRANSITION_COLUMNS)
    ).alias("switches")
    prior = _PRIOR_MINUTES * np.stack(
        [np.ones((3, 3)), _INITIAL_MEANS, 1 + _INITIAL_MEANS**2]
    )

    model = RegimeModel(_INITIAL_MEANS, np.ones((3, 3)), {})
    for _ in range(max_iterations):
        sector_stats = (
            compute_posteriors(sequences_df, model)
            .groupBy("sector")
            .agg(*sufficient_stats)
            .collect()
        )
        weights, sums, sums_of_squares = prior + sum(
            np.reshape(row.moments, (3, 3, 3)) for row in sector_stats
        )
        means = sums / weights
        variances = np.maximum(sums_of_squares / weights - means**2, _MIN_VARIANCE)
        # Order regimes by mean return plus sentiment to prevent label switching during fitting.
        order = np.argsort(
            means[:, SIGNALS.index("move")] + means[:, SIGNALS.index("sentiment")]
        )
        transitions = {}
        for row in sector_stats:
            counts = (
                np.reshape(row.switches, (3, 3))[np.ix_(order, order)]
                + _PRIOR_MINUTES * _INITIAL_TRANSITIONS
            )
            transitions[row.sector] = counts / counts.sum(axis=1, keepdims=True)
        max_change = np.abs(means[order] - model.means).max()
        model = RegimeModel(
            means[order],
            variances[order],
            transitions,
            converged=bool(max_change < tolerance),
        )
        if model.converged:
            return model
    log.warning(
        "the regime model has not converged after %d iterations", max_iterations
    )
    return model


def label_regimes(sequences_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each sector's most likely regime per minute, with regime and next-minute transition probabilities."""
    next_regime_fields = {f"next_{name}": DOUBLE for name in REGIMES}
    transition_schema = build_schema(
        sector=STRING, regime=STRING, switch_probability=DOUBLE, **next_regime_fields
    )
    transition_rows = [
        (sector, regime, 1 - probabilities[i], *probabilities)
        for sector, matrix in model.switching.items()
        for i, (regime, probabilities) in enumerate(zip(REGIMES, matrix.tolist()))
    ]
    most_likely = greatest(
        *(
            struct(col(name).alias("chance"), lit(name).alias("name"))
            for name in REGIMES
        )
    )
    labeled_df = compute_posteriors(sequences_df, model).select(
        from_epoch_minute("minute").alias("window_start"),
        "sector",
        most_likely["name"].alias("regime"),
        *(col(name).alias(f"{name}_probability") for name in REGIMES),
    )
    joined_df = labeled_df.join(
        create_small_df(sequences_df.sparkSession, transition_rows, transition_schema),
        ["sector", "regime"],
        "left",
    )
    return joined_df.select(*labeled_df.columns, *transition_schema.names[2:])


def sector_regime_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Infer each sector's bull, bear or neutral regime per minute, with transition probabilities."""
    sequences_df = materialize(
        build_sector_sequences(
            read_minutes(spark, data_dir), read_table(spark, data_dir, "assets")
        )
    )
    model = fit_regimes(sequences_df)
    model.save(spark, model_path or new_scratch_path(spark, "regimes.json"))
    return label_regimes(sequences_df, model)
