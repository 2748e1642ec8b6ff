"""Registry of reports that the CLI can run on a directory of input tables."""

from homereach.analysis import (
    alternatives,
    demand,
    markets,
    places,
    quick_tiers,
    scenarios,
    years,
)
from homereach.analysis.attribution import explain_index_changes
from homereach.history import price_index, spread, tiers, trends
from homereach.learning import forecast, segments, values
from homereach.learning.tiers import predict_missing_tiers
from homereach.model import scoring
from homereach.quality import (
    coverage,
    crosswalk,
    integrity,
    matching,
    outliers,
    parsing,
    recovery,
)
from homereach.quality.previews import preview_cleaned_sources
from homereach.quality.reconciliation import reconcile_deliveries
from homereach.serving import lookups, texts, top_lists

REPORTS = {
    report.__name__: report
    for report in (
        scoring.score_zip_areas,
        scoring.zip_scores,
        lookups.zip_lookup_batch,
        lookups.missed_lookups,
        lookups.lookup_value_as_of,
        top_lists.top_zips_per_state,
        top_lists.top_requests_batch,
        top_lists.top_areas_national,
        top_lists.national_area_ranking,
        texts.zip_report_text,
        texts.top_list_text,
        preview_cleaned_sources,
        reconcile_deliveries,
        matching.fips_match_stats,
        matching.unmatched_counties,
        matching.county_name_suggestions,
        crosswalk.county_code_crosswalk,
        crosswalk.recoded_zip_scores,
        recovery.recovered_zip_scores,
        integrity.orphan_keys,
        coverage.scoring_audit,
        coverage.unscored_zip_reasons,
        parsing.number_parse_profile,
        outliers.home_value_outliers,
        places.geography_rollup,
        places.metro_ranking,
        places.state_relative_tiers,
        alternatives.better_zips_in_metro,
        scenarios.weight_sensitivity,
        scenarios.bedroom_tiers,
        scenarios.rent_area_spread,
        years.county_rent_burden,
        years.yearly_affordability,
        years.release_diff,
        explain_index_changes,
        markets.market_regions,
        demand.approx_distinct_zips,
        demand.frequent_zips,
        quick_tiers.approx_zip_tiers,
        quick_tiers.approx_tier_cutoffs,
        trends.home_value_growth,
        trends.fill_value_gaps,
        trends.fall_from_peak,
        spread.county_monthly_medians,
        spread.approx_value_quantiles,
        tiers.tier_transitions,
        price_index.state_price_index,
        segments.zip_segments,
        values.estimate_home_values,
        forecast.forecast_home_values,
        predict_missing_tiers,
    )
}
