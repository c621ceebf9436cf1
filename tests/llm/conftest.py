import pytest

#: Texts made up for the tests: odd spacing, letters beyond ASCII, repeats, personal data that belongs to nobody.
ODD_TEXTS = [
    None, "", " \t\n", "one", "One\x0btwo", "a b c " * 400, "x" * 5000, "Ünï cödé ÉÀ 漢字     x",
    "the cat sat on the mat and the cat sat on the mat\nsame line\nsame line\n \n#$%",
    "call +49 (0)30 1234567 now, mail Bob.B@mail.example.org or 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111",
    "IBAN DE89 3704 0044 0532 0130 00 at the bank", "a@b@c.d@e.f.g a@@b.c x@y", "1.2.3.4.5.6.7.8 0001.2.3.4 1.2.3.4567",
    "\U0001f600 5105105105105100 \U0001f600 +1 202 555 0100",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice under different ids, one row without an id, and columns with clashing names."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 2)] + [(None, "one row without an id")]
    schema = "doc_id long, text string, size string, hits string, source string, spans int"
    return spark.createDataFrame([(i, t, "x", None, None if i is None or i % 3 else "s", 1) for i, t in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
