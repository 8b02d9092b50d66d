"""Builders for small synthetic PDF, PNG and JPEG test files."""

import struct
import zlib

import numpy as np


def pdf(*page_sizes: tuple[int, int]) -> bytes:
    page_refs = " ".join(f"{obj_no} 0 R" for obj_no in range(3, 3 + len(page_sizes)))
    pages = [
        f"/Type /Page /Parent 2 0 R /MediaBox [0 0 {width} {height}]"
        for width, height in page_sizes
    ]
    return make_pdf_from_objects(
        "/Type /Catalog /Pages 2 0 R",
        f"/Type /Pages /Count {len(page_sizes)} /Kids [{page_refs}]",
        *pages,
    )


def make_pdf_with_drawing(width: int, height: int, content_stream: str) -> bytes:
    base_pdf = make_pdf_from_objects(
        "/Pages 2 0 R",
        "/Kids [3 0 R]",
        f"/MediaBox [0 0 {width} {height}] /Contents 4 0 R",
    )
    return base_pdf.replace(
        b"trailer",
        f"4 0 obj\n<< >>\nstream\n{content_stream}\nendstream\nendobj\ntrailer".encode(),
    )


def make_pdf_from_objects(*dictionaries: str) -> bytes:
    objects = "".join(
        f"{obj_no} 0 obj\n<< {entries} >>\nendobj\n"
        for obj_no, entries in enumerate(dictionaries, 1)
    )
    return f"%PDF-1.4\n{objects}trailer\n<< /Root 1 0 R >>\n%%EOF\n".encode()


def jpeg(width: int, height: int, comment: bytes = b"scan") -> bytes:
    frame_header = struct.pack(">BHHB3B", 8, height, width, 1, 1, 0x11, 0)
    segments = (
        marker + struct.pack(">H", len(body) + 2) + body
        for marker, body in ((b"\xff\xfe", comment), (b"\xff\xc0", frame_header))
    )
    return b"\xff\xd8" + b"".join(segments) + b"\xff\xd9"


def make_bitmap(
    width: int, height: int, *rectangles: tuple[int, int, int, int]
) -> np.ndarray:
    black_mask = np.zeros((height, width), bool)
    for x1, y1, x2, y2 in rectangles:
        black_mask[y1:y2, x1:x2] = True
    return black_mask


def png(black_mask: np.ndarray, filters: tuple[int, ...] = (0,)) -> bytes:
    """Encode a 1-bit grayscale PNG, cycling through the given filter types, one per scanline."""
    scanlines = np.packbits(~black_mask, axis=1).tolist()
    encoded = bytearray()
    for y, scanline in enumerate(scanlines):
        filter_type = filters[y % len(filters)]
        encoded.append(filter_type)
        for x, value in enumerate(scanline):
            a, b, c = (
                scanlines[row][column] if min(row, column) >= 0 else 0
                for row, column in ((y, x - 1), (y - 1, x), (y - 1, x - 1))
            )
            pa = abs(b - c)
            pb = abs(a - c)
            pc = abs(a + b - 2 * c)
            paeth = a if pa <= pb and pa <= pc else b if pb <= pc else c
            encoded.append((value - [0, a, b, (a + b) // 2, paeth][filter_type]) % 256)
    header = struct.pack(
        ">IIBBBBB", black_mask.shape[1], black_mask.shape[0], 1, 0, 0, 0, 0
    )
    compressed = zlib.compress(encoded)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    serialized_chunks = (
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
        for tag, body in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(serialized_chunks)
