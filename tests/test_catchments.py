"""Towns go to their nearest large city, also across the date line and near the poles (all places made up)."""

from salescope.operators import geo as G
from salescope.sources import curate_geo
from tests.builders import raw_geo


def test_nearest_centre(spark, monkeypatch):
    monkeypatch.setattr(G, "PLACES_PER_BLOCK", 1)
    places = [("East", 0.0, 179.0, 50), ("West", 0.0, -170.0, 40), ("Pole", 89.0, 0.0, 60), ("Twin A", 40.0, 10.0, 30),
              ("Twin B", 40.0, 10.0, 30), ("Over", 0.0, -179.5, 3), ("Cold", 85.0, 180.0, 2), ("Same", 40.0, 10.0, 1),
              (None, 41.0, 10.0, 1), ("Lost", None, 10.0, 1), ("Wrong", 95.0, 10.0, 1), ("East", None, None, 0)]
    rows = [(city, "DE", lat, lng, "2024-01", "A1", "S", deals, 0, None) for city, lat, lng, deals in places]
    got = {r.centre: (r.towns, r.deals) for r in G.city_catchments(curate_geo(raw_geo(spark, rows)), k=5).collect()}
    assert got == {"East": (2, 53), "West": (1, 40), "Pole": (2, 62), "Twin A": (2, 32), "Twin B": (1, 30), None: (2, 2)}
