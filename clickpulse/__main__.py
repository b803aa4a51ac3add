"""Run one named job and write its result.

    python -m clickpulse hot_items /data/shop /out/hot_items
    spark-submit --py-files clickpulse.zip clickpulse/__main__.py hot_items /data/shop /out/hot_items --format csv

The data folder holds one Parquet file per table. The output is replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickpulse.plans import behavior, customers, events, leaderboards, logs, orders, sales, sql, traffic

# Every batch job, by name.
JOBS = {
    f.__name__: f
    for f in [
        leaderboards.hot_items, leaderboards.views_out_of_order, leaderboards.hot_items_report, leaderboards.top_spenders,
        leaderboards.top_priced_orders, leaderboards.cheapest_orders_per_city, leaderboards.first_orders,
        leaderboards.sliding_user_spend,
        orders.running_user_spend, orders.running_max_price, orders.running_max_price_order,
        orders.cheapest_city_by_province, orders.province_order_stats, orders.user_average_price,
        orders.order_json_decode, orders.order_topic_publish,
        behavior.category_totals, behavior.distinct_category_users, behavior.distinct_item_users_hll,
        behavior.distinct_category_users_bloom, behavior.daily_uv_bucketed, behavior.salted_item_counts,
        behavior.observed_row_counts, behavior.behavior_split_by_filter, behavior.behavior_split_by_tag,
        behavior.behavior_side_output, behavior.hourly_window_count, behavior.hourly_pv_uv_sql,
        behavior.daily_behavior_cells, behavior.category_funnel,
        traffic.daily_pv_uv, traffic.daily_pv_uv_bitmap, traffic.approx_daily_uv, traffic.intraday_pv_uv,
        traffic.hourly_pv_uv_changelog, traffic.daily_pv_uv_table_upsert, traffic.arrival_time_window_counts,
        traffic.count_or_time_snapshots,
        logs.word_count, logs.tokenize_lines, logs.running_word_count, logs.tumbling_word_count,
        logs.drop_blank_lines, logs.normalize_text, logs.contains_flag, logs.province_list_prefix,
        logs.word_upper_store, logs.encode_payloads, logs.decode_payloads, logs.extract_printable_payloads,
        logs.view_line_parsing, logs.product_view_counts, logs.ascending_time_audit, logs.marker_lateness_audit,
        logs.message_envelope_decode, logs.click_prefilter, logs.click_log_cleaning, logs.bounded_lateness_audit,
        logs.late_click_report, logs.topic_loss_report,
        events.epoch_to_day, events.format_event_time, events.login_json_encode, events.login_first_in_window,
        events.login_failure_alerts, events.unpaid_orders, events.frequent_transactions,
        events.frequent_transaction_matches, events.count_window_average, events.first_sighting_flags,
        events.login_pairs_join, events.repeated_item_views, events.risky_payments,
        customers.order_attribution, customers.visitor_sessions, customers.customer_rfm, customers.visitor_retention,
        customers.category_affinity,
        sales.abandoned_carts, sales.next_item_suggestions, sales.price_outliers, sales.daily_sales_report,
        sales.customer_city_history, sales.customer_profile,
        sql.sql_over_views, sql.sql_functions,
    ]
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="clickpulse", description="Run a clickpulse job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with one Parquet file per table")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clickpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
