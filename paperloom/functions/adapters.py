"""Adapters from third-party libraries to the interfaces that the operators expect.

The libraries are optional. Each is imported lazily and must be installed on the workers if used.
"""

import io
from collections.abc import Callable, Sequence

import numpy as np

from paperloom.functions.pages import Detection, LazyPages


def load_spacy(name: str) -> Callable[[list[str]], list[list[tuple]]]:
    """Load the named spaCy pipeline for ``ModelTagger``."""
    import spacy

    nlp = spacy.load(name)
    return lambda texts: [
        [(span.start_char, span.end_char, span.text, span.label_) for span in doc.ents]
        for doc in nlp.pipe(texts)
    ]


def load_textblob(name: str) -> Callable[[list[str]], list[tuple]]:
    """Load TextBlob's default sentiment analyser for ``ModelScorer``. ``name`` is ignored."""
    from textblob import TextBlob

    return lambda texts: [tuple(TextBlob(text).sentiment) for text in texts]


def render_document(route: str, content: bytes) -> Sequence[np.ndarray]:
    """Render pages lazily as RGB arrays, using Pillow for images and pdf2image for PDFs."""
    import pdf2image
    from PIL import Image

    def render_page(page_no: int) -> np.ndarray:
        if route == "image":
            return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
        return np.asarray(
            pdf2image.convert_from_bytes(
                content, first_page=page_no + 1, last_page=page_no + 1
            )[0]
        )

    return LazyPages(
        1 if route == "image" else pdf2image.pdfinfo_from_bytes(content)["Pages"],
        render_page,
    )


def load_layoutparser(config: str) -> Callable[[np.ndarray], list[Detection]]:
    """Load the LayoutParser model at ``config`` as a detector. Its class ids must match ``BLOCK_TYPES``."""
    import layoutparser

    model = layoutparser.AutoLayoutModel(config)
    class_ids = {name: class_id for class_id, name in model.label_map.items()}
    return lambda page: [
        Detection(*box.coordinates, box.score, class_ids.get(box.type))
        for box in model.detect(page)
    ]


def load_tesseract() -> Callable[[np.ndarray], str]:
    """Load Tesseract as an OCR engine."""
    import pytesseract

    return lambda crop: pytesseract.image_to_string(crop) if crop.size else ""
