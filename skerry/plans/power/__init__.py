"""Electricity market jobs."""

from skerry.plans.power.areas import area_codes, power_request_plan
from skerry.plans.power.build import (
    power_full_load,
    power_revision_history,
    unit_zone_reconciliation,
)
from skerry.plans.power.generation import (
    capacity_factors,
    generation_by_type,
    generation_forecast,
    generation_hourly,
    generation_legacy_times,
    generation_mix_monthly,
    generation_timing_audit,
    installed_capacity,
)
from skerry.plans.power.load import (
    load_duration_curve,
    load_forecast_correction,
    load_forecast_errors,
    total_load,
    zone_balance_hourly,
)
from skerry.plans.power.rosters import unit_rosters
from skerry.plans.power.units import (
    unit_generation_filled,
    unit_generation_long,
    unit_request_plan,
    unit_standstills,
)

__all__ = [
    "area_codes",
    "capacity_factors",
    "generation_by_type",
    "generation_forecast",
    "generation_hourly",
    "generation_legacy_times",
    "generation_mix_monthly",
    "generation_timing_audit",
    "installed_capacity",
    "load_duration_curve",
    "load_forecast_correction",
    "load_forecast_errors",
    "power_full_load",
    "power_request_plan",
    "power_revision_history",
    "total_load",
    "unit_generation_filled",
    "unit_generation_long",
    "unit_request_plan",
    "unit_rosters",
    "unit_standstills",
    "unit_zone_reconciliation",
    "zone_balance_hourly",
]
