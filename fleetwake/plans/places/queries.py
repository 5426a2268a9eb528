"""Spatial queries over the history and geofence tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.fixes import (
    deduplicate_narrow_fixes,
    deduplicate_fixes,
    filter_moving_rows,
)
from fleetwake.plans.places import discovery, proximity, reachability, zones
from fleetwake.sources import tables


def _load_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_fixes(tables.bus_history(spark, data_dir))


def _load_bare_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_narrow_fixes(tables.bus_history(spark, data_dir))


def _load_zones(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return zones.filter_by_kind(tables.geofences(spark, data_dir), kind)


def zone_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and speed per geofence and hour."""
    return zones.hourly_traffic(
        tables.bus_history(spark, data_dir), tables.geofences(spark, data_dir)
    )


def geofence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geofences that have invalid bounds, are duplicates or have no bus traffic."""
    return zones.audit_geofences(
        tables.bus_history(spark, data_dir), tables.geofences(spark, data_dir)
    )


def zone_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return junction arrivals with the headway since the previous bus in the same direction."""
    return zones.headways(
        _load_fixes(spark, data_dir), _load_zones(spark, data_dir, "junction")
    )


def junction_rider_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rider wait time at each junction, and the excess caused by irregular headways."""
    return zones.estimate_rider_waits(zone_headways(spark, data_dir))


def junction_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's typical and conservative times between junctions, for timetabling."""
    return zones.compute_running_times(
        _load_fixes(spark, data_dir), _load_zones(spark, data_dir, "junction")
    )


def terminal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table between terminals."""
    return zones.compute_terminal_flows(
        _load_bare_fixes(spark, data_dir), _load_zones(spark, data_dir, "terminal")
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes where a bus was within 200 metres of another on the same route and direction."""
    return proximity.detect_bunching(_load_fixes(spark, data_dir))


def nearest_vehicles_to_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three vehicles nearest to each terminal per five-minute period, for dispatch."""
    return proximity.nearest_to_zones(
        tables.bus_history(spark, data_dir), _load_zones(spark, data_dir, "terminal")
    )


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congested regions and the hours they span."""
    return discovery.find_congestion_regions(
        filter_moving_rows(tables.bus_history(spark, data_dir))
    )


def standing_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops, terminals and layover spots as dense clusters of stationary fixes."""
    return discovery.cluster_stationary_fixes(_load_bare_fixes(spark, data_dir))


def slow_spot_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twelve centres for new delay-risk zones."""
    return discovery.find_slow_spot_centres(
        filter_moving_rows(tables.bus_history(spark, data_dir))
    )


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with more signal dropouts than chance or faulty devices can explain."""
    return discovery.find_dead_zones(_load_fixes(spark, data_dir))


def downtown_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest bus travel time to downtown from each served grid cell."""
    return reachability.travel_times_to_downtown(_load_bare_fixes(spark, data_dir))
