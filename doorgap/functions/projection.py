"""Reprojection between EPSG:4326 degrees and EPSG:3081 metres as column math.

EPSG:3081 (NAD83 / Texas State Mapping System) is a Lambert conformal conic
with two standard parallels on the GRS80 ellipsoid. NAD83 is taken equal to
WGS84. The formulas are the ellipsoidal ones of Snyder (1987), *Map
Projections: A Working Manual*, chapter 15; the inverse latitude uses the
closed series for the conformal latitude (Snyder eq. 3-5), so the plan stays
a flat expression instead of an unrolled iteration.

The functions accept any ``Column`` -- including lambda variables inside
``transform`` -- so the same math projects point columns and polygon
vertices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @property
    def n(self) -> float:
        p1, p2 = math.radians(self.lat1), math.radians(self.lat2)
        return (math.log(self._m(p1)) - math.log(self._m(p2))) / (
            math.log(self._t(p1)) - math.log(self._t(p2))
        )

    @property
    def big_f(self) -> float:
        p1 = math.radians(self.lat1)
        return self._m(p1) / (self.n * self._t(p1) ** self.n)

    @property
    def rho0(self) -> float:
        return self.a * self.big_f * self._t(math.radians(self.lat0)) ** self.n


# EPSG:3081 parameters: GRS80, parallels 27 deg 25 min and 34 deg 55 min N,
# origin 31 deg 10 min N 100 deg W, false easting and northing 1,000,000 m.
EPSG_3081 = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=27 + 25 / 60,
    lat2=34 + 55 / 60,
    lat0=31 + 10 / 60,
    lon0=-100.0,
    false_easting=1_000_000.0,
    false_northing=1_000_000.0,
)

SUPPORTED = {3081: EPSG_3081}


def _conic(srid: int) -> LambertConic:
    if srid not in SUPPORTED:
        raise ValueError(f"unsupported SRID {srid}; supported: 4326 and {sorted(SUPPORTED)}")
    return SUPPORTED[srid]


def forward(lon: Column, lat: Column, srid: int = 3081) -> tuple[Column, Column]:
    """Degrees (x = longitude, y = latitude) to projected metres."""
    p = _conic(srid)
    e, n = p.e, p.n
    phi = F.radians(lat)
    es = F.sin(phi) * e
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
    rho = F.pow(t, F.lit(n)) * (p.a * p.big_f)
    theta = (F.radians(lon) - math.radians(p.lon0)) * n
    x = F.sin(theta) * rho + p.false_easting
    y = F.lit(p.false_northing + p.rho0) - rho * F.cos(theta)
    return x, y


def inverse(x: Column, y: Column, srid: int = 3081) -> tuple[Column, Column]:
    """Projected metres back to degrees (x = longitude, y = latitude)."""
    p = _conic(srid)
    e, n = p.e, p.n
    dx = x - p.false_easting
    dy = F.lit(p.rho0) - (y - p.false_northing)
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    t = F.pow(rho / (p.a * p.big_f), F.lit(1.0 / n))
    chi = F.lit(math.pi / 2) - F.atan(t) * 2
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = (
        chi
        + F.sin(chi * 2) * c2
        + F.sin(chi * 4) * c4
        + F.sin(chi * 6) * c6
        + F.sin(chi * 8) * c8
    )
    lon = F.degrees(theta / n) + p.lon0
    return lon, F.degrees(phi)


def project_xy(lon: Column, lat: Column, src: int, dst: int) -> tuple[Column, Column]:
    """Convert a coordinate pair between 4326 and a supported projected SRID."""
    if src == dst:
        return lon, lat
    if src == 4326:
        return forward(lon, lat, dst)
    if dst == 4326:
        return inverse(lon, lat, src)
    raise ValueError(f"cannot convert {src} to {dst} directly")
