"""Command-line parameter parsing."""

from turnstile.__main__ import parse_params


def test_parse_params():
    assert parse_params(["club_ids=151,160", "n=5", "as_of=2026-06-01", "start=2026-05-01T07:00:00"]) == {
        "club_ids": [151, 160], "n": 5, "as_of": "2026-06-01", "start": "2026-05-01T07:00:00",
    }
