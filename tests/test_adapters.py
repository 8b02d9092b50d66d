"""Test the adapters against stub modules that mimic each library's return values. No real library is run."""

import sys
from types import SimpleNamespace as Fake

import numpy as np
import pytest

from paperloom.functions import adapters


@pytest.fixture
def install(monkeypatch):
    return lambda module_name, **attrs: monkeypatch.setitem(
        sys.modules, module_name, Fake(**attrs)
    )


def test_spacy_and_textblob_adapters(install):
    doc = Fake(ents=[Fake(start_char=0, end_char=4, text="York", label_="GPE")])
    install("spacy", load=lambda name: Fake(pipe=lambda texts: [doc for _ in texts]))
    install("textblob", TextBlob=lambda text: Fake(sentiment=(0.1, 0.2)))
    assert adapters.load_spacy("any")(["York"]) == [[(0, 4, "York", "GPE")]]
    assert adapters.load_textblob("any")(["York"]) == [(0.1, 0.2)]


def test_renders_pdf_per_page_and_image_as_single_page(install):
    def fake_convert(content, first_page, last_page):
        return [[[page_no]] for page_no in range(first_page, last_page + 1)]

    install(
        "pdf2image",
        pdfinfo_from_bytes=lambda content: {"Pages": 2},
        convert_from_bytes=fake_convert,
    )
    install("PIL", Image=Fake(open=lambda file: Fake(convert=lambda mode: [[7], [8]])))
    assert [page.tolist() for page in adapters.render_document("pdf", b"")] == [
        [[1]],
        [[2]],
    ]
    assert [page.tolist() for page in adapters.render_document("image", b"")] == [
        [[7], [8]]
    ]


def test_layoutparser_and_tesseract_adapters(install):
    model = Fake(
        label_map={1: "Title"},
        detect=lambda page: [Fake(coordinates=(1, 2, 3, 4), score=0.9, type="Title")],
    )
    install("layoutparser", AutoLayoutModel=lambda config: model)
    install("pytesseract", image_to_string=lambda crop: "words")
    assert adapters.load_layoutparser("any")(np.zeros((5, 5))) == [(1, 2, 3, 4, 0.9, 1)]
    assert [adapters.load_tesseract()(np.zeros((height, 5))) for height in (5, 0)] == [
        "words",
        "",
    ]
