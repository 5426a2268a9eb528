import pytest

from fleetwake import schemas
from fleetwake.plans.dashboard import map_layers
from fleetwake.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.rows import at, create_df, history_row, records


@pytest.fixture(scope="module")
def history(spark):
    minutes = [6, 1, 5, 2, 2, 7, 0]
    rows = [
        history_row(n, event_time=at(minute), speed=float(n))
        for n, minute in enumerate(minutes)
    ]
    return create_df(spark, rows, schemas.HISTORY_SCHEMA).repartition(3)


@pytest.mark.parametrize("tables_dir", ["sample_dir", "awkward_dir"])
def test_point_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, request, tables_dir
):
    history_df = tables.bus_history(spark, request.getfixturevalue(tables_dir))
    sample_table = map_layers.sample_points(history_df).toArrow()
    assert_same_rows(
        map_layers.sample_points(history_df.repartition(7, "speed")), sample_table
    )

    sample_pdf = sample_table.to_pandas().fillna({"route_id": "none"})
    history_pdf = history_df.toArrow().to_pandas().fillna({"route_id": "none"})
    eligible_pdf = history_pdf[
        history_pdf.latitude.between(-90, 90) & history_pdf.longitude.between(-180, 180)
    ]
    assert sample_pdf.id.is_unique
    for route, route_pdf in eligible_pdf.groupby("route_id"):
        route_sample = sample_pdf[sample_pdf.route_id == route]
        assert len(route_sample) == min(len(route_pdf), 500)
        assert route_sample.id.isin(route_pdf.id).all()
        assert route_sample.weight.sum() == pytest.approx(len(route_pdf))
        assert (
            len(route_pdf) < 1000
            or 0.38 <= (route_sample.id <= route_pdf.id.median()).mean() <= 0.62
        )
