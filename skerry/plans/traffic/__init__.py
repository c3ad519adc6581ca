"""Road traffic jobs."""

from skerry.plans.traffic.duplication import traffic_distinct_hours_approx
from skerry.plans.traffic.export import traffic_csv_export
from skerry.plans.traffic.gaps import (
    traffic_gap_interpolation,
    traffic_outages,
    traffic_volume_imputation,
)
from skerry.plans.traffic.hours import traffic_hours_dedup, traffic_hours_upsert
from skerry.plans.traffic.lengths import (
    heavy_vehicle_share,
    length_bin_reconciliation,
    length_lines_repair,
    traffic_length_upsert,
)
from skerry.plans.traffic.loads import (
    traffic_full_load,
    traffic_hourly_by_length,
    traffic_hourly_totals,
)
from skerry.plans.traffic.profiles import (
    traffic_anomalies,
    traffic_profile_clusters,
    traffic_weekly_profile,
)
from skerry.plans.traffic.requests import (
    traffic_pending_windows,
    traffic_request_windows,
    traffic_resume_from_index,
)
from skerry.plans.traffic.stations import station_refresh_merge, traffic_stations
from skerry.plans.traffic.volumes import (
    traffic_average_daily,
    traffic_daily_volumes,
    traffic_growth_index,
    traffic_regional_totals,
)

__all__ = [
    "heavy_vehicle_share",
    "length_bin_reconciliation",
    "length_lines_repair",
    "station_refresh_merge",
    "traffic_anomalies",
    "traffic_average_daily",
    "traffic_csv_export",
    "traffic_daily_volumes",
    "traffic_distinct_hours_approx",
    "traffic_full_load",
    "traffic_gap_interpolation",
    "traffic_growth_index",
    "traffic_hourly_by_length",
    "traffic_hourly_totals",
    "traffic_hours_dedup",
    "traffic_hours_upsert",
    "traffic_length_upsert",
    "traffic_outages",
    "traffic_pending_windows",
    "traffic_profile_clusters",
    "traffic_regional_totals",
    "traffic_request_windows",
    "traffic_resume_from_index",
    "traffic_stations",
    "traffic_volume_imputation",
    "traffic_weekly_profile",
]
