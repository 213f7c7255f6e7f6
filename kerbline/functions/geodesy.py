"""Positions and distances on the WGS-84 ellipsoid."""

from __future__ import annotations

from kerbline.functions.expressions import double, let

EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)

_F = double(FLATTENING)
_ECCENTRICITY_SQUARED = double(FLATTENING * (2 - FLATTENING))
_SECOND_ECCENTRICITY_SQUARED = double((EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
_FIXED_POINT_STEPS = 5
_BISECTION_STEPS = 52
_SHORT_LINE_DEGREES = 0.1
_GRID_STEPS = 2**31 - 1


def _reduced_latitude(latitude: str) -> str:
    return f"atan({double(1 - FLATTENING)} * tan(radians({latitude})))"


def cartesian_km(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centred (ECEF) ``x``, ``y`` and ``z``, avoiding special cases at the poles and antimeridian."""
    reduced_lat = _reduced_latitude(latitude)
    return {
        "x": f"{double(EQUATORIAL_RADIUS_KM)} * cos({reduced_lat}) * cos(radians({longitude}))",
        "y": f"{double(EQUATORIAL_RADIUS_KM)} * cos({reduced_lat}) * sin(radians({longitude}))",
        "z": f"{double(POLAR_RADIUS_KM)} * sin({reduced_lat})",
    }


def squared_chord_upper_bound(squared_chord: str) -> str:
    """Return a squared chord length beyond which every point is also further away by geodesic distance.

    The ellipsoid's curvature varies by 1%, so chord and geodesic distance can rank near ties differently. The
    discrepancy grows with the square of the distance and reaches 1% between antipodal points.
    """
    tolerance = f"{double(0.003 / POLAR_RADIUS_KM**2)} * {squared_chord}"
    return f"pow(sqrt({squared_chord}) * (1 + {tolerance}) + 1e-7D, 2)"


def z_order(latitude: str, longitude: str) -> str:
    """Compute the Z-order (Morton) index. Points with similar indices are usually geographically close."""

    def spread_bits(degrees: str) -> str:
        cell = f"CAST(least(greatest(({degrees} + 180) / 360, 0D), 1D) * {_GRID_STEPS} AS BIGINT)"
        return f"CAST(conv(bin({cell}), 4, 10) AS BIGINT)"

    return f"{spread_bits(latitude)} * 2 + {spread_bits(longitude)}"


def _with_arc_terms(lambda_: str, extra_terms: dict[str, str], result: str) -> str:
    """Bind the auxiliary sphere's great-circle terms for longitude difference ``lambda_``, for use in ``result``."""
    arc_terms = {
        "turn": lambda_,
        "sin_arc": "hypot(p.cos2 * sin(turn), p.cos1 * p.sin2 - p.sin1 * p.cos2 * cos(turn))",
        "cos_arc": "p.sin1 * p.sin2 + p.cos1 * p.cos2 * cos(turn)",
        "sin_azimuth": "IF(sin_arc = 0D, 0D, p.cos1 * p.cos2 * sin(turn) / sin_arc)",
        "tilt": "1D - sin_azimuth * sin_azimuth",
        "cos_mid": "IF(tilt <= 0D, 0D, cos_arc - 2D * p.sin1 * p.sin2 / tilt)",
    }
    return let({**arc_terms, **extra_terms}, result)


def _refine_lambda(lambda_: str) -> str:
    series = "atan2(sin_arc, cos_arc) + c * sin_arc * (cos_mid + c * cos_arc * (2D * cos_mid * cos_mid - 1D))"
    return _with_arc_terms(
        lambda_,
        {"c": f"{_F} / 16D * tilt * (4D + {_F} * (4D - 3D * tilt))"},
        f"p.gap + (1D - c) * {_F} * sin_azimuth * ({series})",
    )


def _solve_lambda() -> str:
    """Solve for Vincenty's lambda, the longitude difference on the auxiliary sphere.

    Fixed-point iteration converges quickly below 90 degrees of longitude. Beyond that it can fail, so bisection is
    used instead. The initial guess is exact in the limit of short distances, so those need only one iteration.
    """
    midpoint = "(bracket[0] + bracket[1]) / 2D"
    is_near = "p.gap < pi() / 2D"
    step = let(
        {"better": _refine_lambda(midpoint)},
        f"CASE WHEN {is_near} THEN array(better, better) WHEN better > {midpoint} THEN array({midpoint}, bracket[1]) "
        f"ELSE array(bracket[0], {midpoint}) END",
    )
    steps = f"array_repeat(0, CASE WHEN p.short THEN 1 WHEN {is_near} THEN {_FIXED_POINT_STEPS} ELSE {_BISECTION_STEPS} END)"
    guess = f"p.gap / sqrt(1D - {_ECCENTRICITY_SQUARED} * p.cos1 * p.cos2)"
    return f"aggregate({steps}, IF({is_near}, array({guess}, {guess}), array(p.gap, pi())), (bracket, step) -> {step})[0]"


def geodesic_km(
    latitude1: str, longitude1: str, latitude2: str, longitude2: str
) -> str:
    """Compute the geodesic distance in kilometres using Vincenty's inverse formula (1975)."""
    raw_delta_lon = f"abs({longitude2} - {longitude1})"
    delta_lon = f"least({raw_delta_lon}, 360D - {raw_delta_lon})"
    # For nearly antipodal points at opposite latitudes, the equation has a discontinuity instead of a root.
    # Perturbing one latitude by less than a centimetre restores the root.
    epsilon = f"IF({delta_lon} > 179D AND abs({latitude1} + {latitude2}) < 1e-8D, IF({latitude2} > 0D, -1e-9D, 1e-9D), 0D)"
    beta1 = _reduced_latitude(latitude1)
    beta2 = f"{_reduced_latitude(latitude2)} + {epsilon}"
    endpoints = (
        f"struct(sin({beta1}) AS sin1, cos({beta1}) AS cos1, sin({beta2}) AS sin2, cos({beta2}) AS cos2, "
        f"radians({delta_lon}) AS gap, {delta_lon} + abs({latitude2} - {latitude1}) < {double(_SHORT_LINE_DEGREES)} AS short)"
    )
    series_terms = {
        "u": f"tilt * {_SECOND_ECCENTRICITY_SQUARED}",
        "b": "u / 1024D * (256D + u * (-128D + u * (74D - 47D * u)))",
    }
    scale = "1D + u / 16384D * (4096D + u * (-768D + u * (320D - 175D * u)))"
    delta_sigma = (
        "b * sin_arc * (cos_mid + b / 4D * (cos_arc * (2D * cos_mid * cos_mid - 1D)"
        " - b / 6D * cos_mid * (4D * sin_arc * sin_arc - 3D) * (4D * cos_mid * cos_mid - 3D)))"
    )
    distance = f"{double(POLAR_RADIUS_KM)} * ({scale}) * (atan2(sin_arc, cos_arc) - {delta_sigma})"
    return let(
        {"p": endpoints}, _with_arc_terms(_solve_lambda(), series_terms, distance)
    )
