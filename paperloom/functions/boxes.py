"""Bounding box geometry, in pixels with the origin at the top left of the page."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

from paperloom.schemas import BOX_COLUMNS


class Padding(NamedTuple):
    left: float
    top: float
    right: float
    bottom: float


# Padding added to a detected box for OCR, so that characters at its edges aren't cropped.
OCR_PADDING = Padding(left=20, top=0, right=20, bottom=15)


class Box(NamedTuple):
    """The four coordinate columns of a bounding box."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, struct: Column | None = None) -> Self:
        """Build a box from a struct column, or from the top-level ``x1`` to ``y2`` columns by default."""
        return cls(
            *(col(name) if struct is None else struct[name] for name in BOX_COLUMNS)
        )

    def padded(self, padding: Padding = OCR_PADDING) -> "Box":
        return Box(
            self.x1 - padding.left,
            self.y1 - padding.top,
            self.x2 + padding.right,
            self.y2 + padding.bottom,
        )

    def clipped(self, width: Column | str, height: Column | str) -> "Box":
        """Clamp each coordinate to the page bounds. Coordinates are never swapped."""
        limits = (width, height, width, height)
        return Box(
            *(
                least(greatest(coord, lit(0)), limit)
                for coord, limit in zip(self, limits)
            )
        )

    def area(self) -> Column:
        """Return the area, or 0 for a degenerate or inverted box."""
        return greatest(self.x2 - self.x1, lit(0)) * greatest(self.y2 - self.y1, lit(0))

    def contains(self, x: Column, y: Column) -> Column:
        """Check whether a point is in the box. Left and top edges are inclusive, right and bottom exclusive."""
        return (x >= self.x1) & (x < self.x2) & (y >= self.y1) & (y < self.y2)

    def is_whole(self) -> Column:
        """Check whether all four coordinates are non-null."""
        return (
            self.x1.isNotNull()
            & self.y1.isNotNull()
            & self.x2.isNotNull()
            & self.y2.isNotNull()
        )

    def columns(self, prefix: str = "") -> list[Column]:
        return [coord.alias(prefix + name) for coord, name in zip(self, BOX_COLUMNS)]
