"""Workflow stages 1-3: preprocessing, data profiling and weight of evidence (WoE) encoding."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.columns import DEMOGRAPHICS, MODEL_FEATURES, STATUS_COLUMNS
from riskloom.operators import portfolio
from riskloom.operators.binning import Binning, information_values, rank_features
from riskloom.operators.encoding import WoeEncoding, get_candidate_features
from riskloom.operators.features import (
    decode_one_hot,
    labelled,
    model_view,
    get_numeric_columns,
    rename_columns,
    unlabelled,
)
from riskloom.operators.lookups import materialize, collect_parameter_rows
from riskloom.operators.sampling import SplitBoundaries, hash_prefix, filter_split
from riskloom.operators.scaling import Scaler
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.folders import Folder
from riskloom.workflow.runner import Stage, Workflow

IV_DECIMALS = 4
SPLITS = ("train", "test")


def load_feature_table(flow: Workflow, folder: Folder, table: str) -> DataFrame:
    """Load a feature table for repeated scans, parsing and checkpointing text formats once per run.

    Parquet is read directly, which is as cheap as reading a checkpoint and preserves bucketing.
    """
    df = folder.read_table(table)
    path = (folder / table).path

    def checkpoint_split(split_name: str) -> DataFrame:
        # A literal split column lets Spark prune the other checkpoint when filtering by split.
        return checkpoint(filter_split(df, split_name)).withColumn(
            "split", F.lit(split_name)
        )

    if folder.table_format(table) != "parquet" and path not in flow.parsed_tables:
        flow.parsed_tables[path] = reduce(
            DataFrame.union, map(checkpoint_split, SPLITS)
        )
    return flow.parsed_tables.get(path, df)


def load_with_labels(
    flow: Workflow, folder: Folder, table: str, split: str | None = None
) -> DataFrame:
    """Load a feature table joined to its labels, for one ``split`` or, by default, both."""
    preprocess_dir = flow.output(PREPROCESS_STAGE)
    cached_df = flow.parsed_tables.get((folder / table).path)

    def join_labels(split_name: str) -> DataFrame:
        if cached_df is None:
            features = folder.read_partition(table, "split", split_name)
        else:
            features = filter_split(cached_df, split_name).drop("split")
        labels = preprocess_dir.read_partition("labels", "split", split_name)
        return features.select(F.lit(split_name).alias("split"), "*").join(labels, "id")

    return reduce(DataFrame.union, map(join_labels, [split] if split else SPLITS))


def load_model_view(flow: Workflow, table: str, split: str | None = None) -> DataFrame:
    """Load the preprocessed ``encoded`` or ``standardised`` features with their labels."""
    return load_with_labels(flow, flow.output(PREPROCESS_STAGE), table, split)


def load_scaler(flow: Workflow) -> Scaler:
    """Load the scaler fitted during preprocessing."""
    return Scaler.from_table(flow.output(PREPROCESS_STAGE).read_table("scaler"))


def _write_by_split(
    flow: Workflow, out: Folder, name: str, df: DataFrame, source: Folder | None = None
) -> None:
    """Write a table partitioned by split, so that train and test can be read independently.

    Parquet tables share the same bucketing, so joining features to labels needs no shuffle.
    """
    if flow.settings.table_format == "parquet":
        out.write_bucketed(name, df, ["id"], partition_by="split", source=source)
    else:
        out.write_table(name, df, flow.settings.table_format, partition_by=["split"])


def _preprocess(flow: Workflow, out: Folder) -> None:
    raw_df = flow.raw_accounts()
    labelled_df = labelled(model_view(raw_df))
    # Reuse one narrow scan for every pass of the split boundary search and for the labels.
    seed = flow.settings.seed
    outcomes = checkpoint(
        labelled_df.select("id", "label", hash_prefix(seed).alias("prefix"))
    )
    boundaries = SplitBoundaries.find(
        outcomes, flow.settings.test_share, seed, "prefix"
    )
    labels = outcomes.select(
        "id", boundaries.column(outcomes, "prefix").alias("split"), "label"
    )
    accounts = labelled_df.withColumn("split", boundaries.column(labelled_df))
    numeric_cols = get_numeric_columns(MODEL_FEATURES)

    def write_features() -> None:
        _write_by_split(
            flow, out, "encoded", accounts.selectExpr("id", "split", *MODEL_FEATURES)
        )
        encoded = load_feature_table(flow, out, "encoded")
        scaler = Scaler.fit(filter_split(encoded, "train"), numeric_cols)
        standardised = scaler.transform(encoded)
        run_concurrently(
            flow.spark,
            lambda: _write_by_split(
                flow, out, "standardised", standardised, out / "encoded"
            ),
            lambda: out.write_table("scaler", scaler.to_table(flow.spark)),
        )

    run_concurrently(
        flow.spark,
        write_features,
        lambda: _write_by_split(flow, out, "labels", labels),
        lambda: out.write_table("unlabelled", unlabelled(rename_columns(raw_df))),
    )
    out.write_manifest(
        "features", {"numeric_cols": numeric_cols, "all_cols": list(MODEL_FEATURES)}
    )
    out.write_manifest("split", asdict(boundaries))


def _profile(flow: Workflow, out: Folder) -> None:
    categorical_cols = ["split", *DEMOGRAPHICS]
    measure_cols = {
        *STATUS_COLUMNS,
        *portfolio.DENSITY_FEATURES,
        *portfolio.CORRELATED_FEATURES,
    }
    accounts = decode_one_hot(load_model_view(flow, "encoded"))
    profile_df = checkpoint(
        accounts.selectExpr("id", *categorical_cols, *sorted(measure_cols))
    )
    out.write_tables(
        {
            "default_rates": lambda: portfolio.compute_rates_by_category(
                profile_df, categorical_cols
            ),
            "feature_density_histograms": lambda: portfolio.compute_class_densities(
                profile_df
            ),
            "default_rate_by_status_month": lambda: portfolio.compute_rates_by_status_month(
                profile_df
            ),
            "default_rate_by_delay_band": lambda: portfolio.compute_rates_by_band(
                profile_df
            ),
            "feature_correlation_matrix": lambda: portfolio.compute_correlations(
                profile_df
            ),
            "risk_scatter_sample": lambda: portfolio.sample_risk_scatter(profile_df),
        }
    )


def _encode_woe(flow: Workflow, out: Folder) -> None:
    preprocess_dir = flow.output(PREPROCESS_STAGE)
    settings = flow.settings
    encoded = load_feature_table(flow, preprocess_dir, "encoded")
    numeric_cols = set(preprocess_dir.read_manifest("features")["numeric_cols"])
    candidates = get_candidate_features(numeric_cols.intersection(encoded.columns))

    # Bin edges do not depend on labels, so only the counting pass needs the join.
    binning = Binning.exact(filter_split(encoded, "train"), candidates, settings.n_bins)
    bins = materialize(
        binning.table(load_with_labels(flow, preprocess_dir, "encoded", "train"))
    )
    bin_rows = collect_parameter_rows(bins, "bins")
    encoding = WoeEncoding.select(bin_rows, settings.min_iv)
    woe_df = encoding.transform(encoded).selectExpr("id", "split", *encoding.columns)
    ranking = rank_features(
        information_values(bins, binning.keys), candidates, settings.min_iv
    )
    run_concurrently(
        flow.spark,
        lambda: _write_by_split(flow, out, "woe", woe_df, preprocess_dir / "encoded"),
        lambda: out.write_tables({"bins": bins, "iv_ranking": ranking}),
    )
    out.write_manifest(
        "selection",
        {
            "selected_features": encoding.features,
            "woe_features": encoding.columns,
            "iv_results": _round_ivs(candidates, bin_rows),
        },
    )


def _round_ivs(candidates: Sequence[str], bin_rows: Sequence[Row]) -> dict[str, float]:
    iv_by_feature = {row.feature: row.iv for row in bin_rows if row.n_samples}
    return {
        name: round(iv_by_feature.get(name, 0.0), IV_DECIMALS) for name in candidates
    }


PREPROCESS_STAGE = Stage(
    "preprocess",
    _preprocess,
    reads=("accounts",),
    uses=("seed", "test_share", "table_format"),
)
PROFILE_STAGE = Stage("profile", _profile, needs=(PREPROCESS_STAGE,))
WOE_STAGE = Stage(
    "evidence", _encode_woe, needs=(PREPROCESS_STAGE,), uses=("n_bins", "min_iv")
)
