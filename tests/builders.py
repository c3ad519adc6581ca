"""Test row builders for the landing tables. All data is synthetic, including the deliberately malformed bodies."""

import json

from tests.support import at

FETCHED_AT = at("2024-05-01")
NAMESPACE = "urn:example:market"


def point_xml(position, quantity) -> str:
    elements = {"position": position, "quantity": quantity}
    return f"<Point>{''.join(f'<{tag}>{text}</{tag}>' for tag, text in elements.items() if text is not None)}</Point>"


def period(start, resolution, *points) -> str:
    """Build a Period element. Each point is either raw XML or a quantity, which gets its 1-based position."""
    points_xml = "".join(
        p if isinstance(p, str) else point_xml(position, p)
        for position, p in enumerate(points, start=1)
    )
    interval_xml = (
        f"<timeInterval><start>{start}</start></timeInterval>" if start else ""
    )
    return f"<Period>{interval_xml}<resolution>{resolution}</resolution>{points_xml}</Period>"


def series(psr_type, *periods) -> str:
    psr_type_xml = (
        f"<MktPSRType><psrType>{psr_type}</psrType></MktPSRType>" if psr_type else ""
    )
    return f"<TimeSeries>{psr_type_xml}{''.join(periods)}</TimeSeries>"


def market_document_xml(*children) -> str:
    return f'<?xml version="1.0"?>\n<GL_MarketDocument xmlns="{NAMESPACE}">{"".join(children)}</GL_MarketDocument>'


def power_payload(
    payload_id, product, body, status=200, area="Z1", day="2024-01-01"
) -> tuple:
    return (payload_id, area, *product, at(day), at(day, 24), FETCHED_AT, status, body)


def volume_measurement(volume, coverage_percent=100.0) -> dict:
    return {
        "coverage": {"percentage": coverage_percent},
        "volumeNumbers": {"volume": volume},
    }


def node(start, volume, coverage_percent=100.0, bins=None) -> dict:
    by_length = [
        {"lengthRange": {"representation": label}, "total": volume_measurement(v)}
        for label, v in (bins or {}).items()
    ]
    return {
        "from": start,
        "total": volume_measurement(volume, coverage_percent),
        "byLengthRange": by_length,
    }


def traffic_body(*nodes) -> str:
    return json.dumps(
        {
            "data": {
                "trafficData": {
                    "volume": {"byHour": {"edges": [{"node": n} for n in nodes]}}
                }
            }
        }
    )


def traffic_payload(payload_id, body, status=200, station=1, window=0) -> tuple:
    start = at("2024-01-01", 100 * window)
    end = at("2024-01-01", 100 * window + 100)
    return (payload_id, station, start, end, at("2024-05-01", payload_id), status, body)


def air_reading(start, value, checked=True) -> dict:
    return {
        "fromTime": start,
        "toTime": "2030-01-01T00:00:00Z",
        "value": value,
        "qualitycontrolled": checked,
    }


def air_body(*readings, component="NO2") -> str:
    return json.dumps([{"component": component, "values": readings}])


def air_payload(payload_id, body, status=200, station=1, year=2024) -> tuple:
    return (payload_id, station, year, FETCHED_AT, status, body)


def station_row(station_id, network="traffic", **overrides) -> tuple:
    defaults = {
        "point_id": f"P{station_id}",
        "name": f"Station {station_id}",
        "kind": "VEHICLE" if network == "traffic" else "ROADSIDE",
        "municipality": "0301",
        "lat": 60.0,
        "lon": 10.0,
        "firsttime": "2024-01-01 01:00:00+01:00",
        "lasttime": None,
    }
    return (station_id, network, *(defaults | overrides).values())


def code_change_row(seq, old_code, new_code, day) -> tuple:
    return (seq, old_code, f"Old {old_code}", new_code, f"New {new_code}", day)


def population_cell(region, age, year, value, segment="S") -> tuple:
    return ("07459", segment, region, age, "", "Personer", str(year), value)


def income_cells(
    region, year, households, income, kind="0000", segment="S"
) -> list[tuple]:
    measures = {"AntallHushold": households, "InntSkatt": income}
    return [
        ("06944", segment, region, "", kind, measure, str(year), value)
        for measure, value in measures.items()
    ]


def code_document(name, **codes) -> tuple:
    return (
        name,
        json.dumps(
            [
                {"code": code, "description": "", "short_name": short_name}
                for code, short_name in codes.items()
            ]
        ),
    )


def single_centrality_document(code, centrality) -> tuple:
    return (
        "centrality",
        json.dumps(
            {"correspondenceItems": [{"sourceCode": code, "targetCode": centrality}]}
        ),
    )
