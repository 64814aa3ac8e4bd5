"""Compare the pretrained tagger and sarcasm classifier with Python reference implementations.

The small model weights are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pytest
from postlens.queries import entities, predictions
from postlens.queries.sql import load_sql
from postlens.sources.schemas import TABLE_SCHEMAS
from tests.compare import collect_by_key, run_sql
from tests.plain import area_under_roc


def build_reference_tagger(data_dir: str, task: str) -> Callable[[str], list[str]]:
    weights = defaultdict(Counter)
    weights_table = run_sql(
        f"SELECT DISTINCT * FROM tagger_weights WHERE task = '{task}'", data_dir
    )
    for row in weights_table.to_pylist():
        weights[row["tag"]][row["feature"], row["feature_value"]] += row["weight"]

    def tag_text(text: str) -> list[str]:
        words, tags = text.split(), [""]
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            context = {
                "prev_word": prev_word,
                "next_word": next_word,
                "prev_tag": tags[-1],
            }
            features = (
                context | {"bias": "", "word": word, "suffix": word[-3:]}
            ).items()
            scores = {
                tag: sum(weights[tag][feature] for feature in features)
                for tag in sorted(weights)
            }
            tags.append(max(scores, key=scores.get))
        return tags[1:]

    return tag_text


def reference_entities(text: str, tags: list[str]) -> list[dict]:
    mentions, start = [], 0
    for word, prev_tag, tag in zip(text.split(), ["O", *tags], tags):
        end = start + len(word)
        if tag.startswith("I-") and prev_tag[2:] == tag[2:]:
            mentions[-1] |= {
                "entity": text[mentions[-1]["start_char"] : end],
                "end_char": end,
            }
        elif tag != "O":
            span = {"start_char": start, "end_char": end}
            mentions.append({"entity": word, "entity_label": tag[2:]} | span)
        start = end + 1
    return mentions


def test_sarcasm_audit_matches_pairwise_reference(spark, small_data):
    scores = collect_by_key(
        predictions.pretrained_sarcasm_inference(spark, small_data), "id"
    )
    valid_labels_sql = f"""
        SELECT DISTINCT label_id, id, community, text_field, sarcastic
        FROM sarcasm_labels JOIN posts ON id = post_id JOIN ({load_sql("clean_text")}) USING (id)
        WHERE sarcastic IN (0, 1)
          AND if(text_field = 'title', processed_title, processed_selftext) > ''
    """
    pairs_by_community = defaultdict(list)
    for label in run_sql(valid_labels_sql, small_data).to_pylist():
        score_col = (
            "title_sarcasm" if label["text_field"] == "title" else "text_sarcasm"
        )
        pairs_by_community[label["community"]].append(
            (scores[label["id"]][score_col], label["sarcastic"])
        )
    overall_auc = area_under_roc(
        [pair for pairs in pairs_by_community.values() for pair in pairs]
    )
    assert overall_auc > 0.7

    audit = collect_by_key(
        predictions.sarcasm_model_audit(spark, small_data), "community"
    )
    assert audit.keys() == pairs_by_community.keys()
    for community, pairs in pairs_by_community.items():
        probabilities, labels = np.array(pairs).T
        assert audit[community] == pytest.approx(
            {
                "community": community,
                "n_labels": len(pairs),
                "sarcastic_share": labels.mean(),
                "mean_probability": probabilities.mean(),
                "brier_score": np.mean((probabilities - labels) ** 2),
                "roc_auc": area_under_roc(pairs) if labels.std() else None,
                "overall_auc": overall_auc,
            }
        )


def test_tagger_matches_greedy_decoding_reference(spark, small_data):
    tag_pos, tag_entities = (
        build_reference_tagger(small_data, task) for task in ("pos", "entity")
    )
    posts = collect_by_key(entities.pretrained_entity_tagging(spark, small_data), "id")
    for post_id, title, body in zip(
        *run_sql(load_sql("clean_text"), small_data).to_pydict().values()
    ):
        assert posts[post_id] == {
            "id": post_id,
            "title_pos": tag_pos(title),
            "text_pos": tag_pos(body),
            "title_entities": reference_entities(title, tag_entities(title)),
            "text_entities": reference_entities(body, tag_entities(body)),
        }
    extracted = {
        mention["entity"]
        for post in posts.values()
        for mention in post["text_entities"]
    }
    gazetteer = set(run_sql("FROM gazetteer", small_data)["phrase"].to_pylist())
    assert extracted & gazetteer and extracted - gazetteer
