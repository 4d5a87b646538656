"""Pure Python reference implementations for computations not covered by SQL."""

import math

Position = tuple[float, float]


def haversine_km(start: Position, end: Position) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def nearest_zone(point: Position, centres: dict[str, Position]) -> str:
    return min(centres, key=lambda zone: (haversine_km(point, centres[zone]), zone))


def first_copies(rows: list[dict]) -> list[dict]:
    latest_first = sorted(rows, key=lambda row: row["ingestion_time"], reverse=True)
    return list({row["event_id"]: row for row in latest_first}.values())


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
