"""Built-in decoders for uploaded files: page size extraction, and rendering of 1-bit scans and rectangle-only PDFs.

They require no native libraries. The operators in :mod:`paperloom.operators.pixels` accept custom replacements.
Each raises an exception for a file it cannot decode.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from paperloom.functions.files import SIGNATURES

PNG_END = b"\x00\x00\x00\x00IEND\xae\x42\x60\x82"
JPEG_END = b"\xff\xd9"
# JPEG start-of-frame (SOF) markers. The frame header contains the image dimensions.
JPEG_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}


class Detection(NamedTuple):
    """A bounding box proposed by a detector, in pixels from the page's top left corner."""

    x1: float
    y1: float
    x2: float
    y2: float
    score: float
    class_id: int | None = None


@dataclass(frozen=True)
class LazyPages(Sequence):
    """Pages rendered on demand. Returning this from a renderer allows a long file to be split across tasks."""

    n_pages: int
    draw: Callable[[int], np.ndarray]

    def __len__(self) -> int:
        return self.n_pages

    def __getitem__(self, page_no: int) -> np.ndarray:
        return self.draw(range(self.n_pages)[page_no])


def page_sizes(route: str, content: bytes) -> Iterator[tuple[float, float]]:
    """Yield the width and height of each page: in points for the 'pdf' route, in pixels for the 'image' route."""
    if route == "pdf":
        yield from (
            (right - left, top - bottom)
            for (left, bottom, right, top), _ in _pdf_pages(content)
        )
    elif content.startswith(SIGNATURES["jpeg"]) and content.endswith(JPEG_END):
        yield _jpeg_size(content)
    else:
        yield _png_header(content)[:2]


def render_scan(route: str, content: bytes) -> Iterator[np.ndarray]:
    """Decode a 1-bit greyscale PNG into a single page of pixels, with 0 for black and 255 for white."""
    width, height, *encoding = _png_header(content)
    if route != "image" or encoding != [1, 0, 0, 0, 0]:
        raise ValueError("only non-interlaced 1-bit grey PNG images are rendered")
    packed = zlib.decompress(b"".join(_png_chunks(content, b"IDAT")))
    scanlines = np.frombuffer(packed, np.uint8).reshape(height, 1 + (width + 7) // 8)
    yield np.unpackbits(
        _unfilter(scanlines[:, 0], scanlines[:, 1:]), axis=1, count=width
    ) * np.uint8(255)


def render_plain(route: str, content: bytes) -> Iterable[np.ndarray]:
    """Like :func:`render_scan`, and also PDF pages that draw only filled rectangles, at one pixel per point."""
    if route != "pdf":
        return render_scan(route, content)
    if not (pages := list(_pdf_pages(content))):
        raise ValueError("the PDF file has no pages")
    return LazyPages(len(pages), lambda page_no: _rasterize_rectangles(*pages[page_no]))


def detect_ink(page: np.ndarray, min_gap: int = 12) -> Iterator[Detection]:
    """Yield a bounding box for each horizontal band of dark pixels, scored by the box's dark pixel ratio."""
    ink_mask = (page if page.ndim == 2 else page.mean(axis=2)) < 128
    rows = np.flatnonzero(ink_mask.any(axis=1))
    for band in (
        np.split(rows, np.flatnonzero(np.diff(rows) > min_gap) + 1) if rows.size else []
    ):
        top, bottom = int(band[0]), int(band[-1]) + 1
        columns = np.flatnonzero(ink_mask[top:bottom].any(axis=0))
        left = int(columns[0])
        right = int(columns[-1]) + 1
        yield Detection(
            left,
            top,
            right,
            bottom,
            np.count_nonzero(ink_mask[top:bottom]) / ((right - left) * (bottom - top)),
        )


def _pdf_pages(content: bytes) -> Iterator[tuple[tuple[float, ...], bytes]]:
    """Yield each page's media box (left, bottom, right, top) and content stream."""
    if not (
        content.startswith(SIGNATURES["pdf"]) and content.rstrip().endswith(b"%%EOF")
    ):
        raise ValueError("not a whole PDF file")
    matches = re.findall(
        rb"\b(\d+)\s+\d+\s+obj\b(.*?)(?:\bstream\b(.*?)endstream\s*)?endobj",
        content,
        re.DOTALL,
    )
    objects = {obj_id: entries for obj_id, entries, _ in matches}
    streams = {obj_id: stream or entries for obj_id, entries, stream in matches}
    catalog = objects[re.findall(rb"/Root\s+(\d+)\s+\d+\s+R", content)[-1]]
    stack = [(re.search(rb"/Pages\s+(\d+)\s+\d+\s+R", catalog)[1], None)]
    while stack:
        obj_id, inherited_box = stack.pop()
        box = re.search(rb"/MediaBox\s*\[([^\]]*)\]", objects[obj_id]) or inherited_box
        if kids := re.search(rb"/Kids\s*\[([^\]]*)\]", objects[obj_id]):
            # Remove the visited node so that a cyclic page tree raises instead of looping forever.
            del objects[obj_id]
            stack += [
                (kid, box) for kid in reversed(re.findall(rb"(\d+)\s+\d+\s+R", kids[1]))
            ]
        else:
            corners = np.sort(np.array(box[1].split(), float).reshape(2, 2), axis=0)
            content_refs = b"".join(
                re.findall(rb"/Contents\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", objects[obj_id])
            )
            parts = (
                streams.get(stream_id, b"")
                for stream_id in re.findall(rb"(\d+)\s+\d+\s+R", content_refs)
            )
            yield tuple(corners.ravel().tolist()), b" ".join(parts)


def _rasterize_rectangles(
    media_box: tuple[float, ...], content_stream: bytes
) -> np.ndarray:
    """Rasterize filled rectangles, setting a pixel to black if its centre lies inside one."""
    left, bottom, right, top = media_box
    page = np.full((round(top - bottom), round(right - left)), 255, np.uint8)
    for instruction in batched(content_stream.split(), 6):
        if instruction[4:] != (b"re", b"f"):
            raise ValueError("only filled rectangles are rendered")
        x, y, width, height = map(float, instruction[:4])
        edges = np.sort([[top - y, top - y - height], [x - left, x + width - left]])
        rows, columns = np.ceil(edges - 0.5).clip(0).astype(int)
        page[slice(*rows), slice(*columns)] = 0
    return page


def _jpeg_size(content: bytes) -> tuple[int, int]:
    offset = 2
    while (marker := content[offset + 1]) not in JPEG_SOF_MARKERS:
        offset += (
            1
            if marker == 0xFF
            else 2 + struct.unpack_from(">H", content, offset + 2)[0]
        )
    height, width = struct.unpack_from(">HH", content, offset + 5)
    return width, height


def _png_header(content: bytes) -> tuple[int, ...]:
    """Parse IHDR into width, height, bit depth, colour type, and the compression, filter and interlace methods."""
    if not (content.startswith(SIGNATURES["png"]) and content.endswith(PNG_END)):
        raise ValueError("not a whole PNG file")
    return struct.unpack(">IIBBBBB", b"".join(_png_chunks(content, b"IHDR")))


def _png_chunks(content: bytes, target_type: bytes) -> Iterator[bytes]:
    offset = len(SIGNATURES["png"])
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        if chunk_type == target_type:
            yield content[offset + 8 : offset + 8 + length]
        offset += length + 12


def _unfilter(filters: np.ndarray, scanlines: np.ndarray) -> np.ndarray:
    """Reverse PNG scanline filters, which store each byte as a delta from a prediction based on its neighbours."""
    if (filters == 2).all():
        return np.cumsum(scanlines, axis=0, dtype=np.uint8)
    decoded = scanlines.copy()
    decoded[filters == 1] = np.cumsum(scanlines[filters == 1], axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters > 1).tolist():
        above = decoded[y - 1] if y else np.zeros_like(scanlines[0])
        decoded[y] = (
            scanlines[y] + above
            if filters[y] == 2
            else _unfilter_sequential(filters[y], scanlines[y], above)
        )
    return decoded


def _unfilter_sequential(
    filter_type: int, scanline: np.ndarray, previous: np.ndarray
) -> list[int]:
    """Reverse the Average or Paeth filter. Each byte depends on the one just decoded, so this can't be vectorized."""
    if filter_type > 4:
        raise ValueError("unknown PNG line filter")
    row, previous_row = [0], [0, *previous.tolist()]
    for delta, upper_left, above in zip(
        scanline.tolist(), previous_row, previous_row[1:]
    ):
        left = row[-1]
        if filter_type == 3:
            predictor = (left + above) // 2
        elif above == upper_left:
            predictor = left
        else:
            predictor = min(
                (left, above, upper_left),
                key=lambda candidate: abs(left + above - upper_left - candidate),
            )
        row.append((delta + predictor) % 256)
    return row[1:]
