"""Every job of the library by name, for tools that run jobs by name (each takes spark, folder)."""

from __future__ import annotations

from fluxcast.plans import customers, demand, forecast, models, outlook, plants, power, ranges, refresh, stacking, tuning

JOBS = {
    "demand_change_by_cause": customers.demand_change_by_cause,
    "restore_customer_ids": customers.restore_customer_ids,
    "demand_forecast_ranges": ranges.demand_forecast_ranges,
    "rejected_sensor_readings": power.rejected_sensor_readings,
    "monthly_plant_energy": plants.monthly_plant_energy,
    "fill_sensor_gaps": plants.fill_sensor_gaps,
    "power_forecast_by_month": plants.power_forecast_by_month,
    "demand_outlook": outlook.demand_outlook,
    "demand_forecast_horizon_backtest": outlook.demand_forecast_horizon_backtest,
    "new_customer_backtest": outlook.new_customer_backtest,
    "lag_best_encodings": outlook.lag_best_encodings,
    "plant_excess_power": power.plant_excess_power,
    # Customer demand: panel, profiles, splits, encodings.
    "prepare_demand_panel": demand.prepare_demand_panel,
    "refresh_demand_panel": refresh.refresh_demand_panel,
    "demand_persistence_backtest": demand.demand_persistence_backtest,
    "densify_panel": demand.densify_panel,
    "volume_lags": demand.volume_lags,
    "forward_fill_volume": demand.forward_fill_volume,
    "sequence_windows": demand.sequence_windows,
    "panel_coverage": demand.panel_coverage,
    "coverage_summary": demand.coverage_summary,
    "customer_volume_totals": demand.customer_volume_totals,
    "sales_volume_trend": demand.sales_volume_trend,
    "volume_group_stats": demand.volume_group_stats,
    "volume_box_stats": demand.volume_box_stats,
    "volume_histogram": demand.volume_histogram,
    "attribute_value_counts": demand.attribute_value_counts,
    "check_attribute_dependency": demand.check_attribute_dependency,
    "customer_key_sets": demand.customer_key_sets,
    "sparsest_customers": demand.sparsest_customers,
    "split_panel": demand.split_panel,
    "split_by_time": demand.split_by_time,
    "customer_mean_median_backtest": demand.customer_mean_median_backtest,
    "scale_volume_min_max": demand.scale_volume_min_max,
    "encode_kfold": demand.encode_kfold,
    "encode_leave_one_out": demand.encode_leave_one_out,
    "encode_smoothed": demand.encode_smoothed,
    "encode_expanding": demand.encode_expanding,
    "running_category_totals": demand.running_category_totals,
    "select_encoding": demand.select_encoding,
    "apply_encoding_to_requests": demand.apply_encoding_to_requests,
    "encode_labels": demand.encode_labels,
    "encode_one_hot": demand.encode_one_hot,
    "write_predictions": demand.write_predictions,
    # Demand models.
    "demand_feature_table": forecast.demand_feature_table,
    "forecast_demand": forecast.forecast_demand,
    "demand_forecast_backtest_models": forecast.demand_forecast_backtest_models,
    "evaluate_demand_holdout": forecast.evaluate_demand_holdout,
    "eliminate_features_demand": forecast.eliminate_features_demand,
    # Plant power: cleaning, positions, profiles, splits.
    "clean_sensors": power.clean_sensors,
    "stream_clean_sensors": power.stream_clean_sensors,
    "prepare_sensor_requests": power.prepare_sensor_requests,
    "sensor_row_index": power.sensor_row_index,
    "drop_segment_outliers": power.drop_segment_outliers,
    "count_bound_violations": power.count_bound_violations,
    "find_unparseable_power": power.find_unparseable_power,
    "missing_value_runs": power.missing_value_runs,
    "sensor_changes": power.sensor_changes,
    "series_overview": power.series_overview,
    "describe_sensors": power.describe_sensors,
    "sensor_correlation_matrix": power.sensor_correlation_matrix,
    "segment_correlation": power.segment_correlation,
    "power_density_curve": power.power_density_curve,
    "compare_sensor_distributions": power.compare_sensor_distributions,
    "presence_matrix_density": power.presence_matrix_density,
    "profile_columns": power.profile_columns,
    "profile_columns_approx": power.profile_columns_approx,
    "assign_folds": power.assign_folds,
    "split_stratified": power.split_stratified,
    "shuffle_splits": power.shuffle_splits,
    "standardize_sensors": power.standardize_sensors,
    "bucketize_targets": power.bucketize_targets,
    "predict_global_mean": power.predict_global_mean,
    "regression_metrics": power.regression_metrics_by_plant,
    "residual_report": power.residual_report,
    # Power models.
    "linear_regression_fit": models.linear_regression_fit,
    "ridge_fit": models.ridge_fit,
    "elastic_net_fit": models.elastic_net_fit,
    "penalized_linear_fit": models.penalized_linear_fit,
    "power_linear_baseline": models.power_linear_baseline,
    "score_requests_clipped": models.score_requests_clipped,
    "cross_validate_models": models.cross_validate_models,
    "summarize_folds": models.summarize_folds,
    "grid_search_models": models.grid_search_models,
    "tune_power_models": tuning.tune_power_models,
    "eliminate_features_power_trees": tuning.eliminate_features_power_trees,
    "eliminate_features_power": models.eliminate_features_power,
    "decision_tree_out_of_fold": models.decision_tree_out_of_fold,
    "random_forest_out_of_fold": models.random_forest_out_of_fold,
    "bagged_trees_out_of_fold": models.bagged_trees_out_of_fold,
    "randomized_trees_out_of_fold": models.randomized_trees_out_of_fold,
    "boosted_trees_out_of_fold": models.boosted_trees_out_of_fold,
    "mlp_out_of_fold": models.mlp_out_of_fold,
    "knn_out_of_fold": models.knn_out_of_fold,
    "adaboost_out_of_fold": models.adaboost_out_of_fold,
    "rbf_regression_out_of_fold": models.rbf_regression_out_of_fold,
    "out_of_fold_meta_features": stacking.out_of_fold_meta_features,
    "stack_models": stacking.stack_models,
    "predict_power": stacking.predict_power,
}
