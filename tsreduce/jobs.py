"""Catalogue of the named jobs, and a command line to run one.

    python -m tsreduce.jobs <job> <tables_dir> [--out <folder>] [--show N]

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the landed Parquet tables
(``hourly_series.parquet``, ``locations.parquet``, ``plant_monthly.parquet``, ...), and returns
a DataFrame. Jobs that write tables or files put them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tsreduce.plans import clustering, features, hydro, irregularities, load, maps, methods, payloads, profile, reservoir, seasons, selection, upsert
from tsreduce.streaming import hourly as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # hourly profile: ingest, audits, representative years, exports
    "ingest_hourly_series": profile.ingest_hourly_series,
    "select_time_period": profile.select_time_period,
    "null_audit": profile.null_audit,
    "location_match_audit": profile.location_match_audit,
    "hourly_completeness_audit": profile.hourly_completeness_audit,
    "series_irregularities": irregularities.series_irregularities,
    "densify_profile": profile.densify_profile,
    "representative_year_profile": profile.representative_year_profile,
    "representative_year_cf": profile.representative_year_cf,
    "dataset_overview": profile.dataset_overview,
    "multi_year_wide_export": profile.multi_year_wide_export,
    "regroup_seasons": profile.regroup_seasons,
    "derive_season_map": seasons.derive_season_map,
    "approx_quantile_band": profile.approx_quantile_band,
    "approx_boxplot_feed": profile.approx_boxplot_feed,
    # single-year features
    "build_features": features.build_features,
    "capacity_factors": features.capacity_factors,
    "daily_totals": features.daily_totals,
    "family_daily_totals": features.family_daily_totals,
    "special_days_classic": features.special_days_classic,
    "feature_means": features.feature_means,
    "interaction_features": features.interaction_features,
    "standardise_across_series": features.standardise_across_series,
    "heatmap_feed": features.heatmap_feed,
    "boxplot_feed": features.boxplot_feed,
    # duration curves and day selection
    "duration_bins": selection.duration_bins,
    "days_in_season": selection.days_in_season,
    "duration_share": selection.duration_share,
    "day_share": selection.day_share,
    "best_single_day": selection.best_single_day,
    "selection_error": selection.selection_error,
    "select_two_days": selection.select_two_days,
    "select_three_days": selection.select_three_days,
    "select_days_optimal": selection.select_days_optimal,
    "finalise_days": selection.finalise_days,
    "phours_export": selection.phours_export,
    "vre_profile_export": selection.vre_profile_export,
    "demand_profile_export": selection.demand_profile_export,
    "selection_report": selection.selection_report,
    "repday_overlay_feed": selection.repday_overlay_feed,
    "reduce_selection_series": selection.reduce_selection_series,
    "day_selection_classic": selection.day_selection_classic,
    # clustering of days and series
    "kmeans_days": clustering.kmeans_days,
    "special_days_from_clusters": clustering.special_days_from_clusters,
    "series_distance_matrix": clustering.series_distance_matrix,
    "series_clustering_selection": clustering.series_clustering_selection,
    "day_selection_clustered": clustering.day_selection_clustered,
    "selection_invariants": methods.selection_invariants,
    "compare_selection_methods": methods.compare_selection_methods,
    # hydro scenarios
    "ingest_plant_monthly": hydro.ingest_plant_monthly,
    "dry_season_average": hydro.dry_season_average,
    "basin_totals": hydro.basin_totals,
    "production_indicators": hydro.production_indicators,
    "quantile_band_feed": hydro.quantile_band_feed,
    "scenario_band_feed": hydro.scenario_band_feed,
    "tail_years": hydro.tail_years,
    "extreme_scenarios": hydro.extreme_scenarios,
    "climate_case_expansion": hydro.climate_case_expansion,
    "availability_factors": hydro.availability_factors,
    "kmeans_years": hydro.kmeans_years,
    "representative_years_scenarios": hydro.representative_years_scenarios,
    "scenario_probabilities": hydro.scenario_probabilities,
    "scenario_production": hydro.scenario_production,
    "hydro_scenarios": hydro.hydro_scenarios,
    "synthetic_hydro_years": hydro.synthetic_hydro_years,
    # synthetic load
    "load_shape_coefficients": load.load_shape_coefficients,
    "load_day_coefficients": load.load_day_coefficients,
    "synthetic_load": load.synthetic_load,
    "load_curve_feed": load.load_curve_feed,
    # reservoirs
    "ingest_inflow": reservoir.ingest_inflow,
    "inflow_variability": reservoir.inflow_variability,
    "reservoir_season_totals": reservoir.reservoir_season_totals,
    "flat_release_audit": reservoir.flat_release_audit,
    "reservoir_smoothing": reservoir.reservoir_smoothing,
    "reservoir_report": reservoir.reservoir_report,
    # maps, web-service answers, incremental and streaming ingest
    "map_points_feed": maps.map_points_feed,
    "ingest_api_payloads": payloads.ingest_api_payloads,
    "incremental_hourly_upsert": upsert.incremental_hourly_upsert,
    "upsert_late_files": upsert.upsert_late_files,
    "stream_hourly_upsert": streaming.stream_hourly_upsert,
    "stream_daily_totals": streaming.stream_daily_totals,
    "stream_payload_ingest": streaming.stream_payload_ingest,
}


def main(argv: list[str] | None = None) -> None:
    from tsreduce.session import local_session

    parser = argparse.ArgumentParser(description="Run one tsreduce job and write or show its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the landed <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
