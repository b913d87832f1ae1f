"""Tests that topic modelling recovers known topics and their regions from synthetic posts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from postlens.functions.text import distinct_terms
from postlens.models import topics
from postlens.models.topics import TopicModel, regional_topics
from postlens.operators.lookups import lookup
from postlens.plans.features import discover_post_topics
from tests import plain
from tests.tools import assert_rows_equal, make_df, point, post, get_fixture_dir

TOPIC_LOCATIONS = {"sea": point(10.0, 10.0), "hill": point(-40.0, 100.0), "town": None}


def generate_topic_posts() -> list[dict]:
    rng = random.Random(1)
    return [
        post(
            1,
            " ".join(["the", *(f"{topic_name}-{rng.randrange(15)}" for _ in range(6))]),
            location=location,
        )
        for topic_name, location in TOPIC_LOCATIONS.items()
        for _ in range(200)
    ]


def test_recovers_synthetic_topics_by_region(spark):
    posts_without_topic = [
        post(1, text, location=TOPIC_LOCATIONS["sea"])
        for text in (None, " ", "one text again and again")
    ] * 100
    posts = make_df(spark, generate_topic_posts() + posts_without_topic)
    rows = regional_topics(
        posts, length=1, n_topics=8, anchors=distinct_terms
    ).collect()
    topic_by_geohash = {
        plain.geohash(location, 1): topic_name
        for topic_name, location in TOPIC_LOCATIONS.items()
    }
    for row in rows:
        assert all(
            term.startswith(topic_by_geohash[row.geohash])
            for term in row.typical_terms[:5]
        )
    assert sum(row.n_posts for row in rows if row.topic is not None) == 600
    assert [(row.n_posts, row.corpus_share) for row in rows if row.topic is None] == [
        (100, pytest.approx(1 / 7))
    ]


def test_hashtags_link_topics_across_languages(spark):
    rng, posts = random.Random(1), []
    for topic_name, language in product(TOPIC_LOCATIONS, ("north", "south")):
        for i in range(200):
            filler = [f"{language}-filler-{rng.randrange(20)}" for _ in range(8)]
            tags = (
                [f"#{topic_name}{tag}" for tag in rng.sample(range(4), 2)]
                if i % 2
                else []
            )
            topic_term = f"{language}-{topic_name}-{rng.randrange(2)}"
            posts.append(
                post(
                    1,
                    " ".join([*filler, topic_term, *tags]),
                    location=TOPIC_LOCATIONS[topic_name],
                )
            )
    rows = regional_topics(make_df(spark, posts), length=1).collect()
    assert sorted((row.topic, row.n_posts, row.n_anchored) for row in rows) == [
        (topic, 400, 200) for topic in range(3)
    ]


def test_excess_hashtag_groups_merge_into_topics_with_similar_vocabulary(spark):
    # 24 groups of 12 hashtags. The eight small groups share vocabulary and location with the first eight large ones.
    rng, posts = random.Random(2), []
    for group in range(24):
        for i in range(200 if group < 16 else 120):
            tags = [f"#g{group}x0", f"#g{group}x{1 + i % 11}"]
            topic_terms = [f"theme{group % 16}-{rng.randrange(30)}" for _ in range(3)]
            posts.append(
                post(
                    1,
                    " ".join(topic_terms + tags),
                    location=point(0.0, 11.25 * (group % 16)),
                )
            )
    # A single hashtag is enough to assign the topic, even a rare hashtag from a small group.
    posts += [
        post(1, f"#g{group}x11", location=point(0.0, 11.25 * (group % 16)))
        for group in range(24)
    ]
    rows = regional_topics(make_df(spark, posts), length=2).collect()
    assert sorted(row.topic for row in rows) == list(range(16))
    assert sorted(row.n_anchored for row in rows) == [201] * 8 + [322] * 8
    assert all(
        row.corpus_share == pytest.approx(row.n_posts / len(posts)) for row in rows
    )


def test_topic_shares_sum_to_one_per_region(spark):
    rows = discover_post_topics(spark, get_fixture_dir("sf0.01")).collect()
    shares = Counter()
    for row in rows:
        shares[row.geohash] += row.region_share
    assert shares == pytest.approx(dict.fromkeys(shares, 1))
    assert len({tuple(row.typical_terms) for row in rows}) >= 12
    posts_with_terms = [
        row
        for row in plain.read(get_fixture_dir("sf0.01"), "posts")
        if plain.terms(row["text"])
    ]
    assert sum(row.n_posts for row in rows) == len(posts_with_terms)


def test_topic_discovery_is_deterministic(spark):
    assert_rows_equal(
        *(discover_post_topics(spark, get_fixture_dir("sf0.001")) for _ in range(2))
    )


def test_finds_no_topics_without_recurring_terms(spark):
    result = regional_topics(
        make_df(spark, [post(1, "alone"), post(2, None)]), length=2
    )
    assert_rows_equal(result, [(None, [], 1.0, None, 1, 0, 1.0)])


@pytest.mark.parametrize(
    ("room", "joined_terms"),
    [
        ({}, set()),
        ({"max_common_bytes": 150}, {"kelp", "crag", "unheard"}),
        ({"max_common_bytes": 0}, {"sea", "hill", "kelp", "crag", "unheard"}),
    ],
    ids=["all_common", "some_rare", "all_rare"],
)
def test_classify_scores_all_terms_but_shuffles_only_rare_ones(
    spark, monkeypatch, room, joined_terms
):
    counts = {"sea": (90, 10), "hill": (10, 70), "kelp": (3, 0), "crag": (0, 2)}
    model_rows = [
        (topic, term, c)
        for term, topic_counts in (counts | {None: (100, 80)}).items()
        for topic, c in enumerate(topic_counts)
    ]
    model = TopicModel.of(
        spark.createDataFrame(model_rows, "topic int, term string, c bigint"), 2
    )
    actual_joined_terms = set()
    items = [
        dict(zip([*counts, "unheard"], frequencies, strict=True))
        for frequencies in product(range(3), repeat=5)
        if any(frequencies)
    ]
    item_term_counts = [
        (item_id, term, c)
        for item_id, item in enumerate(items)
        for term, c in item.items()
        if c
    ]

    def predict_topic(item: dict[str, int]) -> int | None:
        log_scores = [
            math.log(n_texts)
            + sum(
                item[term] * math.log((counts[term][topic] + 0.5) / smoothed_total)
                for term in counts
            )
            for topic, (n_texts, smoothed_total) in enumerate([(100, 105), (80, 84)])
        ]
        return (
            log_scores.index(max(log_scores))
            if any(item[term] for term in counts)
            else None
        )

    def lookup_spy(df, *args, **kwargs):
        actual_joined_terms.update(row.term for row in df.collect())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(topics, "lookup", lookup_spy)
    predictions = model.classify(
        spark.createDataFrame(item_term_counts, "item int, term string, c int"), **room
    )
    assert_rows_equal(predictions, enumerate(map(predict_topic, items)))
    assert actual_joined_terms == joined_terms
