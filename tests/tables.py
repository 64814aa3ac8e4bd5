"""Helpers for building small input tables. All posts, names and credentials are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postlens.sources.schemas import TABLE_SCHEMAS

HOUR, DAY = 3600, 86_400
NOW = 1_719_792_000.0
FIRST_FETCH = datetime(2024, 7, 1)
CREDENTIALS = {
    "clientId": "id-1",
    "clientSecret": "hush-1",
    "username": "me",
    "password": "hush-2",
}

WORD_TABLES = {
    "lexicon": [
        ("good", 0.7, 0.6, 1.9),
        ("great", 0.8, 0.75, 3.1),
        ("bad", -0.7, 0.65, -2.5),
        ("awful", -1.0, 1.0, -2.0),
        ("plain", 0.0, 0.1, 0.0),
        ("gloom", None, None, -1.2),
        ("neat", 0.5, None, None),
        ("vague", None, 0.3, None),
        ("flame", 0.25, 0.5, 0.1),
        ("super", 0.3, 0.7, 2.9),
    ],
    "modifiers": [
        ("really", "booster", 0.293, 1.5),
        ("barely", "booster", -0.293, 0.5),
        ("super", "booster", 0.293, 1.625),
        ("never", "negator", -0.74, -0.5),
        ("not", "negator", -0.74, -0.5),
    ],
    "stop_words": [
        (word,) for word in "i do not so and now a a you that is can the don't".split()
    ],
    "word_forms": [
        ("goods", "good", "NOUN"),
        ("good", "good", "ADJ"),
        ("knows", "know", "VERB"),
        ("know", "know", "VERB"),
        ("cans", "can", "NOUN"),
        ("axes", "axis", "NOUN"),
        ("axis", "axi", None),
        ("wow", "wow", "INTJ"),
        ("we", "we", "PRON"),
        ("family", "family", "NOUN"),
        ("never", "never", "ADV"),
    ],
    "gazetteer": [
        ("new york", "GPE"),
        ("new york", "GPE"),
        ("york", "PERSON"),
        ("york", "GPE"),
        ("york city bank", "ORG"),
        ("new york times", "ORG"),
        ("bank", "ORG"),
        ("élan", "PRODUCT"),
        ("the bank", "ORG"),
    ],
    "contractions": [
        ("don't", "do not"),
        ("can't", "can not"),
        ("can't've", "can not have"),
        ("gonna", "going to"),
        ("i'd", "i would"),
    ],
    "emoji_names": [
        ("😀", "grinning_face"),
        ("🔥", "flame"),
        ("❤", "plain_heart"),
        ("❤\ufe0f\u200d🔥", "Burning-Heart"),
        ("1\ufe0f\u20e3", "key_1"),
        ("*\ufe0f\u20e3", "key_$0\\"),
        ("ℹ", "info"),
    ],
}

FRAGMENTS = [
    *"good great bad awful plain gloom neat vague super really barely never not goods cans".split(),
    *"axes wow wowow we family knows unhappy made disagree yes incorrect scared quickly".split(),
    *"new york city bank times the Élan İstanbul NAÏVE_ok straße rhythm 石雲 𝐛𝐨𝐥 ½ Ⅷ ٣".split(),
    *"don't DON’T can't've can't'vee gonna i'd 𝐛don't don't_ 3gonna awwww www http".split(),
    *"😀 🔥🔥 ❤ ❤\ufe0f\u200d🔥 1\ufe0f\u20e3 *\ufe0f\u20e3 ℹ 🦤 e\u0301 a\u200bb".split(),
    *"https://x.example/don't?p=1 $1,200.50 12% 2024-13-45 12024-01-02 3.5. $ 1,,2".split(),
    *[
        "new york",
        "New York Times",
        "york city bank",
        "[removed]",
        '"a,b"',
        "\\N",
        "\x00",
    ],
]
SEPARATORS = [" "] * 12 + [
    "",
    "'",
    ". ",
    "! ",
    "?\n",
    ", ",
    "\r\n",
    "\t",
    "\u00a0",
    "\u3000",
    "  ",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write each input table as two Parquet files. Rows may be dicts or tuples."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        fields = [field.split() for field in schema_ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows.get(name, WORD_TABLES.get(name, []))
        ]
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = pa.Table.from_pylist(records[part::2], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def make_post(
    id: str, community: str = "forum", title="", selftext="", **overrides
) -> dict:
    text_fields = {
        "id": id,
        "community": community,
        "title": title,
        "selftext": selftext,
    }
    return (
        text_fields
        | {"score": 1, "num_comments": 1, "created_utc": NOW, "author": "ann"}
        | overrides
    )


def make_posts_from_bodies(*bodies: str | None) -> list[dict]:
    """Build one post per body, with sequential IDs starting at '0'."""
    return [make_post(str(i), selftext=body) for i, body in enumerate(bodies)]


def make_fetch(fetch_id: int, hours: float, id: str, **post_fields) -> dict:
    fetched_at = FIRST_FETCH + timedelta(hours=hours)
    return {"fetch_id": fetch_id, "fetched_at": fetched_at} | make_post(
        id, **post_fields
    )


def make_listing_payload(*children) -> str:
    """Build the JSON payload of a listing page, wrapping each dict child as a post."""
    wrapped = [
        {"kind": "post", "data": child} if isinstance(child, dict) else child
        for child in children
    ]
    return json.dumps({"data": {"after": None, "children": wrapped}})


def make_page(
    page_id: int, payload: str | None, status: int | None = 200, **overrides
) -> dict:
    key_fields = {
        "page_id": page_id,
        "crawl_id": 1,
        "community": "forum",
        "page_no": page_id,
    }
    return (
        key_fields
        | {"fetched_at": FIRST_FETCH, "http_status": status, "payload": payload}
        | overrides
    )


def make_request(request_id: int, config: dict | str | None) -> tuple:
    """Build a run request row. A dict config is merged with test credentials; a string is used as is."""
    config_json = (
        json.dumps(CREDENTIALS | config) if isinstance(config, dict) else config
    )
    return request_id, FIRST_FETCH, config_json


def generate_edge_case_text(rng: random.Random, max_fragments: int = 25) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " \n", "123", "the a"])
    length = rng.randint(1, max_fragments)
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(length)
    )


def generate_edge_case_rows() -> dict[str, list]:
    """Generate nulls, ties, duplicates and malformed records, with a third of the rows on one hot key."""
    rng = random.Random(7)
    communities = ["big"] * 5 + [
        "zorvabets",
        "zorvabets",
        "Big",
        'q"uote,\n',
        "é",
        "",
        "𝐛",
        "～",
    ]
    ages = [0, HOUR, DAY, 7 * DAY, 400 * DAY]
    community_filters = [None, ["big"], ["big"], ["é", "gone", "big", ""], ["gone"], []]

    def generate_post(id: str) -> dict:
        return make_post(
            id,
            rng.choice(communities),
            generate_edge_case_text(rng, 5),
            generate_edge_case_text(rng, rng.choice([10, 25, 25, 25, 250])),
            score=rng.choice([None, -3, 0, 5, 5, 5, 2**33, rng.randrange(100)]),
            num_comments=rng.choice([None, 0, 2, 70_000, rng.randrange(50)]),
            created_utc=NOW - rng.choice([*ages, rng.randrange(30 * DAY)]),
            url=rng.choice([None, "", " x "]),
            author=rng.choice([None, "", "ann", "Ann", "None"]),
            upvote_ratio=rng.choice([None, 0.1, 1 / 3]),
        )

    def generate_fetch(fetch_id: int) -> dict:
        original = rng.choice(
            [posts[0], rng.choice(posts), generate_post(f"n{rng.randrange(12)}")]
        )
        snapshot = rng.choice(
            [original, original | {"score": 9}, generate_post(original["id"])]
        )
        return make_fetch(
            fetch_id, rng.choice([0, 6, 6, rng.uniform(0, 60)]), **snapshot
        )

    def generate_page(page_id: int) -> dict:
        children = [
            generate_post(f"p{rng.randrange(20)}") for _ in range(rng.randrange(6))
        ]
        children.insert(
            1,
            rng.choice([{"id": "x"}, {"created_utc": 5}, None, 7, generate_post("x")]),
        )
        payload = make_listing_payload(*children)
        bad_payloads = [
            None,
            "",
            payload[:-1],
            payload[:90],
            payload + "x",
            "<html>",
            '{"data":{}}',
            make_listing_payload(),
        ]
        return make_page(
            page_id,
            rng.choice(bad_payloads) if rng.random() < 0.2 else payload,
            rng.choice([200] * 15 + [None, 503]),
            crawl_id=rng.choice([1, 1, 1, 2, 3, 4, 5]),
            community=rng.choice(["big", "big", "é"]),
            page_no=rng.randint(1, 6),
            fetched_at=FIRST_FETCH + timedelta(hours=rng.randrange(3)),
        )

    def generate_request(request_id: int) -> tuple:
        config = {
            "communities": rng.choice(community_filters),
            "timeframe": rng.choice(
                [None, "hour", "day", "month", "year", "all", "all", "Week"]
            ),
            "postLimit": rng.choice([None, 1, 5, 6, 6, 1000, 0]),
        }
        return make_request(request_id, config)

    posts = [generate_post(f"p{i}") for i in range(120)]
    posts += [make_post(f"c{i}", "copies", "good", "really bad bank") for i in range(6)]
    posts += [make_post("alone", "alone", None, None, score=None, num_comments=None)]
    fetches = [generate_fetch(i) for i in range(90)]
    pages = [generate_page(i) for i in range(50)]
    labels = [
        (
            n,
            rng.choice(["p0", "gone", f"p{n}"]),
            rng.choice(["title", "selftext"]),
            label,
        )
        for n, label in enumerate([0, 1, 0, None] * 25)
    ]
    return {
        "posts": posts,
        "post_fetches": fetches + rng.choices(fetches, k=10) + fetches[:1] * 40,
        "listing_pages": pages + rng.choices(pages, k=12),
        "run_requests": [generate_request(i) for i in range(40)]
        + [make_request(40, None)],
        "sarcasm_labels": labels + labels[:10],
    }
