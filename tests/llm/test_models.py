"""What the trained models add to the strict patterns. All names, numbers and
credentials are made up for the tests."""

from __future__ import annotations

import random
import string

from salesmart.llm import personal, secrets

PERSONAL = {
    "My number is 555-123-4567": "555-123-4567",
    "Ring Anna on 0171 2345678": "0171 2345678",
    "john dot smith at gmail dot com": "john dot smith at gmail dot com",
    "You can write to maria (at) uni-bonn (dot) de any time": "maria (at) uni-bonn (dot) de",
    "Leave a message at 212 555 0188 after six, or call back": "212 555 0188",
    "Visa 4111 1111 1111 1112 expires soon": "4111 1111 1111 1112",
}
PLAIN = [
    "call me: 2024-05-12 is the deadline",
    "The total was 12 345 678 euros",
    "We met at noon. Then we left",
    "They were at home. At last it rained",
    "item 1234 5678 9012 3456 is sold out",
    "between 1914-1918 and 1939-1945 many left",
]
NAMES = [
    "/blog/2024/05/how-to-build-a-data-pipeline",
    "123e4567-e89b-12d3-a456-426614174000",
    "src/main/java/com/example/OrderService2Test",
    "Donaudampfschifffahrtsgesellschaft2000",
    "getHttpResponseCodeFor404Errors",
    "MAX_RETRY_COUNT_PER_REQUEST_5",
    "COVID-19-vaccination-programme",
]


def _added(found):
    return {r["doc_id"]: [s["match"] for s in r["spans"] if s not in r["certain"]] for r in found.collect()}


def test_personal_data_in_sentences(spark):
    docs = spark.createDataFrame([(t, t) for t in [*PERSONAL, *PLAIN]], "doc_id string, text string")
    assert _added(personal.find_personal_data(docs)) == {t: [s] for t, s in PERSONAL.items()} | {t: [] for t in PLAIN}


def test_random_strings_and_names(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in (20, 24, 32) for _ in range(100)]
    docs = spark.createDataFrame([(t, f"see {t} for more") for t in [*keys, *NAMES]], "doc_id string, text string")
    added = _added(secrets.find_secrets(docs))
    assert all(added[t] == [] for t in NAMES)
    assert sum(added[t] == [t] for t in keys) >= 0.95 * len(keys)
