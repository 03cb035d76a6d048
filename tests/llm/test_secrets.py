"""Random strings against ordinary ones that the models were not trained on, and texts with very many matches."""

import base64
import random
import string

import pytest
from pyspark.sql import functions as F

from postlens.llm import secrets

ORDINARY = """
www.example.org/world/politics/election-results src/main/java/org/apache/commons ThisIsAnOrdinaryCamelCaseIdentifier
2024-01-15T10-30-00-backup test_user_login_fails_2023 github/workflows/build-and-test MAX_CONNECTION_TIMEOUT_SECONDS
node_modules/react-dom/server IMG_20230714_183025_cropped quarterly-report-2022-final-v3 getElementsByClassNameOrTagName
""".split()


@pytest.fixture(scope="module")
def ratios(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    return secrets.log_ratios(secrets.labelled_strings(docs))


def reported(spark, ratios, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sum(r[0] for r in secrets.find_secrets(docs, ratios).select(F.exists("secrets", lambda s: s["kind"] == secrets.BASE_KINDS).cast("int")).collect())


def test_random_strings_are_told_from_ordinary_ones(spark, ratios):
    chance = random.Random(2)
    # Made up for the test: nothing here opens anything.
    keys = ["".join(chance.choices(string.ascii_letters + string.digits, k=k)) for k in (20, 24, 32, 40) * 15]
    keys += [base64.urlsafe_b64encode(chance.randbytes(24)).decode() for _ in range(40)]
    assert reported(spark, ratios, [f"see {name} for more" for name in ORDINARY]) == 0
    assert reported(spark, ratios, [f"it is {key} today" for key in keys]) >= 0.98 * len(keys)


def test_places_of_very_many_matches(spark, ratios):
    numbers = [f"{k * 7919 + 2**60:016x}" for k in range(100_000)]
    found = secrets.find_secrets(spark.createDataFrame([(" é ".join(numbers),)], "text string"), ratios).first().secrets
    assert [(s.start, s.end) for s in found if s.kind == 2] == [(k * 19, k * 19 + 16) for k in range(len(numbers))]
