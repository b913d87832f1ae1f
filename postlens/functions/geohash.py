"""Geohash cells as positions on an integer grid.

Geohashes of a given length tile the globe with a regular grid. The column index ``x`` increases eastwards
from the antimeridian and the row index ``y`` increases northwards from the south pole. Counts, neighbours
and cell bounds use integer arithmetic on that grid; the base-32 string just interleaves
the bits of ``x`` and ``y``. All columns are passed by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_LENGTH = 12
EARTH_RADIUS_KM = 6371.0

_FINEST_BITS = MAX_LENGTH * 5 // 2

# A digit's five bits alternate between the axes: three go to the leading axis and two to the other.
# Longitude leads in the first digit, latitude in the second, and so on.
_EVEN_BITS = [int(f"{value:05b}"[0::2], 2) for value in range(32)]
_ODD_BITS = [int(f"{value:05b}"[1::2], 2) for value in range(32)]
_DIGIT_BY_AXES = [
    digit for _, _, digit in sorted(zip(_EVEN_BITS, _ODD_BITS, ALPHABET, strict=True))
]


def _sql_array(values: list) -> str:
    return f"array({', '.join(map(repr, values))})"


def is_valid_point(point: str) -> Column:
    """Return true if both coordinates are in range, otherwise false or null. NaN is out of range."""
    return F.expr(
        f"{point}.latitude BETWEEN -90 AND 90 AND {point}.longitude BETWEEN -180 AND 180"
    )


def unit_vector(point: str) -> list[Column]:
    """Convert a point to a unit vector: x towards (0, 0), y towards longitude 90, z towards the north pole."""
    latitude = F.radians(f"{point}.latitude")
    longitude = F.radians(f"{point}.longitude")
    return [
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    ]


def area_km2(west: str, south: str, east: str, north: str) -> Column:
    """Return the spherical area of a bounding box in square kilometres.

    The difference of sines is computed as a product to avoid precision loss for very small and polar boxes.
    """
    width = F.radians(F.col(east) - F.col(west))
    mid_latitude = F.radians((F.col(north) + F.col(south)) / 2)
    half_height = F.radians((F.col(north) - F.col(south)) / 2)
    return 2 * EARTH_RADIUS_KM**2 * width * F.cos(mid_latitude) * F.sin(half_height)


def _axis_index(degrees: str, span: int, bits: int) -> Column:
    # Dividing before shifting the origin is exact: the step is exactly representable as a double, so a value one ULP
    # below a cell boundary still maps to the lower index. Adding 90 or 180 first would lose that ULP.
    step = span / 2**_FINEST_BITS
    finest_index = f"least(floor({degrees} / {step!r}D) + {2 ** (_FINEST_BITS - 1)}, {2**_FINEST_BITS - 1})"
    return F.expr(f"int(shiftright({finest_index}, {_FINEST_BITS - bits}))")


@dataclass(frozen=True)
class Grid:
    """The grid of all geohashes of a given length."""

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= MAX_LENGTH:
            raise ValueError(
                f"a geohash has 1 to {MAX_LENGTH} characters, not {self.length}"
            )

    @property
    def x_bits(self) -> int:
        return (5 * self.length + 1) // 2

    @property
    def y_bits(self) -> int:
        return 5 * self.length // 2

    def position(self, point: str) -> dict[str, Column]:
        """Return the cell ``x`` and ``y`` for a valid point. Boundary points map to the cell north or east."""
        return {
            "x": _axis_index(f"{point}.longitude", 360, self.x_bits),
            "y": _axis_index(f"{point}.latitude", 180, self.y_bits),
        }

    def encode(self, x: str = "x", y: str = "y") -> Column:
        """Encode a grid position as a geohash."""
        digits = []
        for i in range(self.length):
            prefix_grid = Grid(i + 1)
            x_expr = f"shiftright({x}, {self.x_bits - prefix_grid.x_bits})"
            y_expr = f"shiftright({y}, {self.y_bits - prefix_grid.y_bits})"
            leading, trailing = (y_expr, x_expr) if i % 2 else (x_expr, y_expr)
            digits.append(
                f"{_sql_array(_DIGIT_BY_AXES)}[({leading} & 7) * 4 + ({trailing} & 3)]"
            )
        # concat_ws is non-nullable, so joins on the result add no null checks that would evaluate it twice.
        return F.expr(f"concat_ws('', {', '.join(digits)})")

    def decode(self, geohash: str = "geohash") -> dict[str, Column]:
        """Decode a geohash of this length into ``x`` and ``y``. Both are null if it contains an invalid character."""
        x = y = "0"
        for i in range(self.length):
            digit_value = f"instr('{ALPHABET}', substr({geohash}, {i + 1}, 1)) - 1"
            leading = f"* 8 + get({_sql_array(_EVEN_BITS)}, {digit_value})"
            trailing = f"* 4 + get({_sql_array(_ODD_BITS)}, {digit_value})"
            x_expr, y_expr = (trailing, leading) if i % 2 else (leading, trailing)
            x, y = f"({x} {x_expr})", f"({y} {y_expr})"
        return {"x": F.expr(x), "y": F.expr(y)}

    def edges(self, x: str = "x", y: str = "y") -> dict[str, Column]:
        """Return the cell's exact ``west``, ``south``, ``east`` and ``north`` bounds in degrees."""
        width = 360 / 2**self.x_bits
        height = 180 / 2**self.y_bits
        west = F.col(x) * width - 180
        south = F.col(y) * height - 90
        return {
            "west": west,
            "south": south,
            "east": west + width,
            "north": south + height,
        }

    def shifted(
        self, offsets: list[tuple[int, int]], x: str = "x", y: str = "y"
    ) -> Column:
        """Return an array of ``(x, y)``, one per offset. Longitude wraps; use ``has_row`` to bounds-check ``y``."""
        cells = (
            f"struct(pmod({x} + {dx}, {2**self.x_bits}) AS x, {y} + {dy} AS y)"
            for dx, dy in offsets
        )
        return F.expr(f"array({', '.join(cells)})")

    def has_row(self, y: str = "y") -> Column:
        """Return true if the row index is within the grid, or false if it is beyond a pole."""
        return F.col(y).between(0, 2**self.y_bits - 1)

    def touches_pole(self, y: str = "y") -> Column:
        """Return true for the southernmost and northernmost rows."""
        return F.col(y).isin(0, 2**self.y_bits - 1)
