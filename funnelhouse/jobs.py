"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from funnelhouse.plans.bronze import access, cards, collection, files
from funnelhouse.plans.bronze import exports as bronze_exports
from funnelhouse.plans.estimates import sketches
from funnelhouse.plans.gold import incremental, runs, star
from funnelhouse.plans.history import merges, timelines
from funnelhouse.plans.identity import clusters, duplicates
from funnelhouse.plans.models import forecast, matching, supervised, unsupervised
from funnelhouse.plans.quality import raw_tables, star_checks
from funnelhouse.plans.reports import funnel, journeys, rankings, timing
from funnelhouse.plans.silver import dates
from funnelhouse.plans.silver import exports as silver_exports
from funnelhouse.streaming import contact_events, deal_events, ingest, totals

Job = Callable[..., DataFrame]

# Parsers for option types whose constructors cannot parse a string. Lists are comma-separated.
_OPTION_PARSERS = {
    date: date.fromisoformat,
    tuple: lambda text: tuple(filter(None, text.split(","))),
}

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "runs": (
        runs.etl_full_run,
        runs.etl_all_sources_run,
        runs.silver_from_bronze,
        runs.gold_from_silver,
        incremental.etl_incremental_run,
    ),
    "bronze": (
        collection.bronze_refresh,
        collection.bronze_collect_with_fallback,
        cards.bronze_lead_cards,
        cards.page_pattern_choice,
        cards.keyword_blocks,
        cards.capture_completeness,
        files.csv_export_scan,
        files.csv_header_drift,
        files.export_diff,
        bronze_exports.multi_source_union,
        bronze_exports.csv_export_write,
        bronze_exports.status_filter,
        bronze_exports.export_preview,
        access.latest_token_rows,
        access.latest_access_code,
        access.latest_token_per_account,
        access.inbox_access_code,
    ),
    "silver": (
        silver_exports.silver_leads,
        silver_exports.silver_closer,
        silver_exports.typed_export,
        dates.parse_export_dates,
    ),
    "gold": (
        star.gold_star_build,
        star.dim_customer,
        star.dim_seller,
        star.dim_origin,
        star.dim_stage,
        star.fact_leads,
        star.gold_star_conformed,
        star.dim_customer_conformed,
        star.dim_seller_conformed,
        star.dim_origin_conformed,
        star.dim_stage_conformed,
    ),
    "quality": (
        raw_tables.null_profile,
        raw_tables.column_type_inference,
        raw_tables.normalize_text_columns,
        raw_tables.lead_validation,
        raw_tables.snapshot_arrival_delay,
        star_checks.dim_step_counts,
        star_checks.orphan_rows,
        star_checks.dim_key_duplicates,
        star_checks.fanout_overstatement,
    ),
    "history": (
        merges.deal_upsert,
        merges.full_refresh_merge,
        merges.dim_customer_incremental,
        timelines.deal_history_versions,
        timelines.month_end_funnel,
        timelines.stage_transitions,
        timelines.time_in_stage,
        timelines.stage_win_probability,
    ),
    "reports": (
        funnel.funnel_summary,
        funnel.loss_reasons,
        funnel.tag_performance,
        funnel.form_answer_conversion,
        timing.cohort_conversion,
        timing.sales_cycle,
        timing.daily_open_deals,
        timing.time_to_close_curve,
        rankings.seller_monthly_ranking,
        rankings.customer_lifetime_value,
        journeys.closer_handoff,
        journeys.origin_attribution,
        journeys.origin_removal_effect,
    ),
    "identity": (
        duplicates.shared_phones,
        duplicates.customer_name_variants,
        duplicates.similar_customers,
        clusters.customer_identity_clusters,
        clusters.golden_customer,
    ),
    "estimates": (
        sketches.approx_distinct_customers,
        sketches.approx_value_quantiles,
        sketches.approx_hot_keys,
        sketches.approx_origin_overlap,
    ),
    "models": (
        supervised.lead_win_score,
        supervised.deal_value_estimate,
        supervised.loss_reason_from_notes,
        unsupervised.lead_segments,
        unsupervised.note_topics,
        forecast.lead_volume_forecast,
        matching.customer_match_model,
    ),
    "streaming": (
        ingest.stream_bronze_files,
        ingest.stream_silver_ingest,
        ingest.stream_fact_load,
        totals.stream_open_funnel,
        totals.stream_daily_activity,
        deal_events.stream_status_changes,
        deal_events.stream_stalled_deals,
        contact_events.stream_submission_bursts,
        contact_events.stream_handoff_deadline,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}


def writes_tables(job: Job) -> bool:
    """Return whether the job has an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters


def parse_options(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments, converting each to the type of its default."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    types = {
        parameter.name: type(parameter.default)
        for parameter in parameters
        if parameter.name != "out_dir"
    }
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in types:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(types) or 'none'}"
            )
        options[name] = _OPTION_PARSERS.get(types[name], types[name])(value)
    return options
