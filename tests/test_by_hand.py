"""Small query tests with hand-computed results, covering ties, poles, the antimeridian, missing days and nulls."""

from __future__ import annotations

from datetime import date

import pytest

from postlens.plans import archive, corpus, feed, maps, models, words
from tests.tools import (
    assert_rows_equal,
    timestamp_at,
    point,
    post,
    status,
    nth_window_end,
    write_tables,
)

# Their geohashes are s0000..., s00tw..., zzzzz..., bpbpb... and 00000...
ORIGIN = point(0.0, 0.0)
NEAR_ORIGIN = point(1.0, 1.0)
NORTH_EAST = point(90.0, 180.0)
NORTH_WEST = point(90.0, -180.0)
SOUTH_WEST = point(-90.0, -180.0)
OUT_OF_RANGE_POINT = point(91.0, 0.0)

SECONDS_PER_DAY = 86_400
JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
JAN_4 = date(2024, 1, 4)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, posts=(), **tables: query(
        spark, write_tables(tmp_path, posts=posts, **tables)
    )


def make_repeated_posts(
    location: dict | None, text: str | None = "", times: int = 1, **fields
) -> list[dict]:
    return [post(1, text, location=location, **fields)] * times


def test_density_pyramid(run):
    cells_df = run(
        maps.density_pyramid,
        make_repeated_posts(ORIGIN, times=3)
        + make_repeated_posts(NEAR_ORIGIN)
        + make_repeated_posts(NORTH_EAST)
        + make_repeated_posts(None),
    )
    assert cells_df.count() == 3 * 2 + 5 * 3
    assert_rows_equal(
        cells_df.filter("hash_length IN (1, 4)"),
        [
            ("s", 1, None, 4, 80.0, 1.0),
            ("z", 1, None, 1, 20.0, 0.25),
            ("s000", 4, "s00", 3, 60.0, 1.0),
            ("s00t", 4, "s00", 1, 20.0, 1 / 3),
            ("zzzz", 4, "zzz", 1, 20.0, 1 / 3),
        ],
    )


def test_daily_density_frames(run):
    posts = (
        make_repeated_posts(ORIGIN, times=3, ts=timestamp_at(SECONDS_PER_DAY - 1))
        + make_repeated_posts(SOUTH_WEST, ts=timestamp_at(0))
        + make_repeated_posts(ORIGIN, ts=timestamp_at(SECONDS_PER_DAY))
    )
    assert_rows_equal(
        run(
            maps.daily_density_frames,
            posts
            + make_repeated_posts(ORIGIN, times=2, ts=timestamp_at(3 * SECONDS_PER_DAY))
            + make_repeated_posts(ORIGIN),
        ),
        [
            (JAN_1, "s000", 3, 75.0, 1.0, 3),
            (JAN_1, "0000", 1, 25.0, 1 / 3, 1),
            (JAN_2, "s000", 1, 100.0, 1.0, -2),
            (JAN_4, "s000", 2, 100.0, 1.0, 2),
        ],
    )


def test_smoothing_wraps_at_antimeridian_but_not_at_pole(run):
    assert_rows_equal(
        run(
            maps.smoothed_cell_density,
            make_repeated_posts(NORTH_EAST, times=2)
            + make_repeated_posts(NORTH_WEST)
            + make_repeated_posts(OUT_OF_RANGE_POINT),
        ),
        [
            ("zzzzy", 0, 2, 2 / 6, 2 / 3),
            ("zzzzz", 2, 3, 3 / 6, 1.0),
            ("bpbpb", 1, 3, 3 / 6, 1.0),
            ("bpbpc", 0, 1, 1 / 6, 1 / 3),
            ("zzzzw", 0, 2, 2 / 9, 4 / 9),
            ("zzzzx", 0, 3, 3 / 9, 2 / 3),
            ("bpbp8", 0, 3, 3 / 9, 2 / 3),
            ("bpbp9", 0, 1, 1 / 9, 2 / 9),
        ],
    )


def test_adaptive_cell_exactly_at_half_percent_threshold_is_not_split(run):
    posts = (
        make_repeated_posts(NORTH_EAST, times=395)
        + make_repeated_posts(SOUTH_WEST, times=2)
        + make_repeated_posts(ORIGIN, times=2)
        + make_repeated_posts(NEAR_ORIGIN)
    )
    assert_rows_equal(
        run(maps.adaptive_density_cells, posts + make_repeated_posts(None, times=500)),
        [
            ("z" * 12, 12, 395, 98.75),
            ("0", 1, 2, 0.5),
            ("s000", 4, 2, 0.5),
            ("s00t", 4, 1, 0.25),
        ],
    )


def test_home_cell_density(run):
    tied_home_posts = make_repeated_posts(NORTH_EAST, user_id=1) + make_repeated_posts(
        ORIGIN, user_id=1
    )
    majority_home_posts = make_repeated_posts(
        SOUTH_WEST, times=3, user_id=2
    ) + make_repeated_posts(ORIGIN, times=2, user_id=2)
    assert_rows_equal(
        run(
            maps.home_cell_density,
            tied_home_posts
            + majority_home_posts
            + make_repeated_posts(None, user_id=3),
        ),
        [
            ("0000", 1, 50.0, 0, 3, 0),
            ("s000", 1, 50.0, 1, 1, 2),
            ("zzzz", 0, 0.0, 1, 0, 1),
        ],
    )


def test_cell_flows(run):
    locations = [
        ORIGIN,
        NEAR_ORIGIN,
        NORTH_EAST,
        OUT_OF_RANGE_POINT,
        ORIGIN,
        NORTH_EAST,
    ]
    sequential_posts = [
        post(9 - i, location=location, ts=timestamp_at(i))
        for i, location in enumerate(locations)
    ] * 2
    tied_timestamp_posts = (
        make_repeated_posts(NORTH_EAST, user_id=2, ts=timestamp_at(0))
        + make_repeated_posts(ORIGIN, user_id=2, ts=timestamp_at(0))
        + make_repeated_posts(SOUTH_WEST, user_id=2)
    )
    assert_rows_equal(
        run(maps.cell_flows, sequential_posts + tied_timestamp_posts),
        [("s00", "zzz", 3, 2), ("zzz", "s00", 1, 1)],
    )


def test_cell_media_and_users(run):
    posts = (
        make_repeated_posts(ORIGIN, times=2, user_id=9, has_media=True)
        + make_repeated_posts(ORIGIN, times=2, user_id=7)
        + make_repeated_posts(ORIGIN)
    )
    assert_rows_equal(
        run(
            maps.cell_media_and_users,
            posts
            + make_repeated_posts(NORTH_WEST, user_id=9)
            + make_repeated_posts(point(None, 0.0)),
        ),
        [("s000", 5, 2, 0.4, 3, 7, 0.4), ("bpbp", 1, 0, 0.0, 1, 9, 1.0)],
    )


def test_user_activity_profile(run):
    posts = [post(1, "a", ts=timestamp_at(0), has_media=True)] * 2 + [
        post(2, "A", ts=timestamp_at(3_599)),
        post(3, None, ts=timestamp_at(SECONDS_PER_DAY)),
    ]
    assert_rows_equal(
        run(corpus.user_activity_profile, [*posts, post(4, None, user_id=2)]),
        [
            (1, 4, 80.0, 3, 2, 2, timestamp_at(0), timestamp_at(SECONDS_PER_DAY), 2),
            (2, 1, 20.0, 1, 0, 0, None, None, 0),
        ],
    )


def test_hourly_post_profile(run):
    posts = [post(1, ts=timestamp_at(0))] * 3 + [
        post(2, ts=timestamp_at(3_599), user_id=2, has_media=True),
        post(3, ts=timestamp_at(7_200)),
        post(4),
    ]
    assert_rows_equal(
        run(corpus.hourly_post_profile, posts),
        [(timestamp_at(0), 4, 2, 1, 0.25), (timestamp_at(7_200), 1, 1, 0, 0.0)],
    )


def test_corpus_fault_report(run):
    posts = [
        post(1, None, location=point(float("nan"), 0.0), ts=timestamp_at(0)),
        post(1, " \t", location=point(None, None), ts=timestamp_at(0)),
        post(1, "", location=OUT_OF_RANGE_POINT, ts=timestamp_at(0)),
        post(2, "\xa0", location=NORTH_WEST),
    ]
    expected_counts = {
        "null_text": 1,
        "blank_text": 2,
        "null_location": 0,
        "bad_point": 3,
        "null_ts": 1,
        "repeated_id": 2,
    }
    assert_rows_equal(
        run(corpus.corpus_fault_report, posts),
        [(fault, n, n / 4) for fault, n in expected_counts.items()],
    )


def make_archived_posts(window_number: int, *posts: dict) -> list[dict]:
    return [row | {"window_end_ms": nth_window_end(window_number)} for row in posts]


def test_archive_window_profile(run):
    first_window_posts = make_archived_posts(
        1,
        *[post(1, ts=timestamp_at(5), has_media=True)] * 2,
        post(2, ts=timestamp_at(9), user_id=2),
        post(3),
    )
    assert_rows_equal(
        run(
            archive.archive_window_profile,
            archived_posts=make_archived_posts(3, post(1), post(1), post(4))
            + first_window_posts,
        ),
        [
            (nth_window_end(1), 4, 3, 2, 0, 2, 1, timestamp_at(5), timestamp_at(9)),
            (nth_window_end(3), 3, 2, 1, 1, 0, 3, None, None),
        ],
    )


def test_archive_gaps(run):
    rows = (
        make_archived_posts(1, post(1))
        + make_archived_posts(2, post(2), post(2))
        + make_archived_posts(5, post(3))
    )
    assert_rows_equal(
        run(
            archive.archive_gaps,
            archived_posts=[*rows, post(4, window_end_ms=nth_window_end(6) + 1)],
        ),
        [
            (nth_window_end(2), nth_window_end(5), 2, 2, 1),
            (nth_window_end(5), nth_window_end(6) + 1, 1, 1, 1),
        ],
    )


def test_reconcile_archive_with_corpus(run):
    invalid_location = point(float("nan"), None)
    posts = [
        post(1, location=invalid_location),
        post(2),
        post(3, "other"),
        post(3, "same"),
        post(4, "Case"),
    ]
    matched_posts = make_archived_posts(
        1,
        post(1, location=invalid_location),
        post(2, location=point(None, None)),
        *[post(3, "same")] * 2,
    )
    unmatched_posts = make_archived_posts(2, post(4, "case"), post(5))
    assert_rows_equal(
        run(
            archive.reconcile_archive_with_corpus,
            posts,
            archived_posts=matched_posts + unmatched_posts,
        ),
        [(nth_window_end(1), 3, 0, 3, 0, True), (nth_window_end(2), 2, 1, 0, 1, False)],
    )


def make_feed_lines(*timed_payloads: tuple[float, str]) -> list[dict]:
    return [
        {"line_id": i, "received_at": timestamp_at(offset_seconds), "payload": payload}
        for i, (offset_seconds, payload) in enumerate(timed_payloads)
    ]


def test_feed_health_by_window(run):
    # Synthetic payloads, two of which are deliberately malformed.
    payloads = [
        '{"id":1,"user":{"id":2},"limit":0}',
        "",
        " \t",
        '{"limit":3}',
        '{"id":1}',
        '{"delete":',
    ]
    feed_lines = make_feed_lines(
        *((299.9, payload) for payload in payloads), (300, '{"delete":{}}')
    )
    assert_rows_equal(
        run(feed.feed_health_by_window, feed_lines=feed_lines),
        [(nth_window_end(1), 6, 1, 2, 1, 2), (nth_window_end(2), 1, 0, 0, 1, 0)],
    )


def test_vocabulary_coverage(run):
    assert_rows_equal(
        run(
            words.vocabulary_coverage,
            [post(1, text) for text in ("B b\ta ", "b  z a", None, " ")],
        ),
        [
            ("b", 3, 2, 1, 3 / 8),
            ("", 2, 2, 2, 5 / 8),
            ("a", 2, 2, 3, 7 / 8),
            ("z", 1, 1, 4, 1.0),
        ],
    )


def test_vocabulary_growth(run):
    posts = (
        make_repeated_posts(None, "a A b", ts=timestamp_at(0))
        + make_repeated_posts(None, " ", ts=timestamp_at(SECONDS_PER_DAY))
        + make_repeated_posts(None, "b b! c", 2, ts=timestamp_at(3 * SECONDS_PER_DAY))
    )
    assert_rows_equal(
        run(words.vocabulary_growth, posts + make_repeated_posts(None, "c d")),
        [(JAN_1, 3, 2, 2, 2), (JAN_4, 6, 3, 2, 4)],
    )


def test_word_frequency_spectrum(run):
    posts = (
        make_repeated_posts(None, "a a A  b")
        + make_repeated_posts(None, "a b")
        + make_repeated_posts(None, None)
    )
    assert_rows_equal(
        run(words.word_frequency_spectrum, posts), [(1, 2), (2, 1), (3, 1)]
    )


def test_cell_distinctive_terms(run):
    posts = (
        make_repeated_posts(ORIGIN, "sea sea gulf bay the", 3)
        + make_repeated_posts(ORIGIN, "sea rare")
        + make_repeated_posts(NORTH_EAST, "the ice", 2)
    )
    assert_rows_equal(
        run(words.cell_distinctive_terms, posts + make_repeated_posts(None, "sea", 9)),
        [
            ("s00", 1, "sea", 4, 1.0),
            ("s00", 2, "bay", 3, 1.0),
            ("s00", 3, "gulf", 3, 1.0),
            ("s00", 4, "the", 3, 0.6),
        ],
    )


def test_term_geographic_spread(run):
    posts = (
        make_repeated_posts(NORTH_EAST, "hi hi nine", 4)
        + make_repeated_posts(NORTH_WEST, "Hi nine", 4)
        + make_repeated_posts(ORIGIN, "hi", 2)
    )
    posts += make_repeated_posts(ORIGIN, "nine") + make_repeated_posts(
        OUT_OF_RANGE_POINT, "hi nine"
    )
    assert_rows_equal(
        run(words.term_geographic_spread, posts), [("hi", 10, 3, "bpb", 0.4, 100 / 36)]
    )


def test_hashtag_density(run):
    posts = (
        make_repeated_posts(ORIGIN, "#Sun! #sun a#b # #-", 2)
        + make_repeated_posts(ORIGIN, None, 2)
        + make_repeated_posts(SOUTH_WEST, "#sun #été_2#x")
    )
    assert_rows_equal(
        run(words.hashtag_density, posts),
        [
            ("#sun", "s00", 2, 0.5, 1.0),
            ("#sun", "000", 1, 1.0, 0.5),
            ("#été_2", "000", 1, 1.0, 1.0),
        ],
    )


def test_region_language_similarity(run):
    posts = (
        make_repeated_posts(ORIGIN, "a a a b b b b")
        + make_repeated_posts(NORTH_EAST, "A", 2)
        + make_repeated_posts(SOUTH_WEST, "b b c c d")
    )
    assert_rows_equal(
        run(
            words.region_language_similarity,
            posts + make_repeated_posts(NORTH_WEST, "apart"),
        ),
        [("s0", "zz", 1, 3 * 2 / (5 * 2)), ("00", "s0", 1, 2 * 4 / (3 * 5))],
    )


def test_script_use_by_region_counts_letters_per_unicode_script(run):
    posts = make_repeated_posts(
        ORIGIN, '"да" (ok) 1! #tag @name http://link.test'
    ) + make_repeated_posts(NORTH_EAST, "猫がスキ აბგა")
    assert_rows_equal(
        run(words.script_use_by_region, posts + make_repeated_posts(ORIGIN, None)),
        [
            ("s0", "Cyrillic", 2, 0.5),
            ("s0", "Latin", 2, 0.5),
            ("zz", "Han", 1, 0.125),
            ("zz", "Hiragana", 1, 0.125),
            ("zz", "Katakana", 2, 0.25),
            ("zz", "Georgian", 4, 0.5),
        ],
    )


def test_term_media_association(run):
    posts = (
        make_repeated_posts(None, "pic pic nine", 5, has_media=True)
        + make_repeated_posts(None, "PIC nine", 4)
        + make_repeated_posts(None, "pic")
    )
    assert_rows_equal(
        run(words.term_media_association, posts + make_repeated_posts(None, None, 10)),
        [("pic", 10, 5, 0.5, 2.0)],
    )


def test_trending_terms(run):
    def make_daily_posts(day: int, text: str, n_users: int) -> list[dict]:
        return [
            post(1, text, user_id=user_id, ts=timestamp_at(day * SECONDS_PER_DAY))
            for user_id in range(n_users)
        ] * 2

    posts = (
        make_daily_posts(0, "flat", 3)
        + make_daily_posts(0, "up", 1)
        + make_daily_posts(1, "flat b a", 3)
        + make_daily_posts(1, "up", 7)
        + make_daily_posts(3, "up", 3)
    )
    assert_rows_equal(
        run(words.trending_terms, posts + make_daily_posts(1, "few", 2)),
        [
            (JAN_1, 1, "flat", 3, 0, 4.0),
            (JAN_2, 1, "up", 7, 1, 4.0),
            (JAN_2, 2, "a", 3, 0, 4.0),
            (JAN_2, 3, "b", 3, 0, 4.0),
            (JAN_4, 1, "up", 3, 0, 4.0),
        ],
    )


def test_term_collocations(run):
    posts = (
        make_repeated_posts(None, "New  york", 5)
        + make_repeated_posts(None, "new shoes", 4)
        + make_repeated_posts(None, "ha " * 6)
        + make_repeated_posts(None, "old york")
    )
    assert_rows_equal(
        run(words.term_collocations, posts + make_repeated_posts(None, "new")),
        [("new", "york", 5, 5 * 15 / (9 * 6)), ("ha", "ha", 5, 5 * 15 / (5 * 5))],
    )


def test_status_location_is_predicted_from_highest_confidence_term(run):
    posts = (
        make_repeated_posts(ORIGIN, "the sea", 4)
        + make_repeated_posts(NORTH_EAST, "the ice", 3)
        + make_repeated_posts(NORTH_EAST, "the once")
    )
    texts = ["THE the ice unknown", "once", "offshore", None]
    statuses = [
        status(status_id, 0, text, geo_location=SOUTH_WEST)
        for status_id, text in enumerate(texts)
    ]
    predictions_df = run(
        models.locate_statuses_from_text,
        posts + make_repeated_posts(None, "offshore"),
        statuses=statuses + statuses[:1],
    )
    assert_rows_equal(
        predictions_df.drop("received_at"),
        [
            (0, "00", 3, "zz"),
            (0, "00", 3, "zz"),
            (1, "00", 1, "s0"),
            (2, "00", 0, "s0"),
            (3, "00", 0, "s0"),
        ],
    )
