"""Jobs that combine multiple feeds."""

from skerry.plans.linked.exposure import (
    air_nearest_counter,
    air_traffic_correlation,
    municipal_environment_panel,
)
from skerry.plans.linked.prediction import no2_hourly_prediction
from skerry.plans.linked.triage import payload_triage

__all__ = [
    "air_nearest_counter",
    "air_traffic_correlation",
    "municipal_environment_panel",
    "no2_hourly_prediction",
    "payload_triage",
]
