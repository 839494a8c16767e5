from pyspark.sql import functions as F

from adpath.functions.payload import attribute_map, repair_quotes, unwrap_braces
from adpath.operators import events
from tests.rows import clickstream


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_repair_quotes_replaces_curly_double_quotes_only(spark):
    values = ['{“size”: “M”}', 'price ”5”', '‘kept’', 'plain', '', None]
    expected = ['{"size": "M"}', 'price "5"', '‘kept’', 'plain', '', None]
    assert _one_column(spark, values, repair_quotes) == expected


def test_unwrap_removes_exactly_one_brace_layer(spark):
    values = ['{{"a": 1}}', '{"a": 1}', "no braces", "", None, '} before {', '{{"a": "x"}} tail', "{\n}"]
    assert _one_column(spark, values, unwrap_braces) == ['{"a": 1}', '"a": 1', "", "", None, "", '{"a": "x"}', "\n"]


def test_attribute_map_accepts_only_a_leading_json_object(spark):
    values = [
        '{{"a": "x", "n": 7, "b": true, "z": null}}',
        '{{"a": "x"} trailing text}',
        '{"a": "x"}',
        "{{'a': 'x'}}",
        "{{a: \"x\"}}",
        '{{"a": NaN}}',
        '{{"a": "x"',
        "{{}}",
        "",
        None,
    ]
    maps = _one_column(spark, values, attribute_map)
    assert maps[0] == {"a": "x", "n": "7", "b": "true", "z": None}
    assert maps[1] == {"a": "x"}
    assert maps[2] is None
    assert maps[3] is None
    assert maps[4] is None
    assert maps[5] is None
    assert maps[6] is None
    assert maps[7] == {}
    assert maps[8] is None and maps[9] is None


def test_filter_event_types_is_exact(spark):
    rows = [("u", str(i), "2024-01-01 00:00:00", t, None) for i, t in enumerate(
        ["app_open", "App_Open", "app_open ", " purchase", "purchase", "app_close", "app close", None, "view_item"])]
    kept = events.filter_event_types(clickstream(spark, rows)).collect()
    assert sorted(r.eventType for r in kept) == ["app_close", "app_open", "purchase"]


def test_extract_attributes_lifts_any_subset_of_the_three_keys(spark):
    keys = ("campaign_id", "channel_id", "purchase_id")
    rows, expected = [], {}
    for chosen in range(8):
        present = [key for i, key in enumerate(keys) if chosen >> i & 1]
        for style, (left, right) in enumerate(('""', "“”", "””")):
            event = f"{chosen}-{style}"
            # The value names its key; a key that no column takes stands in between.
            pairs = [f"{left}{key}{right}: {left}of {key}{right}" for key in [*present[:1], "shelf", *present[1:]]]
            kind = ("app_open", "purchase", "view_item")[style]
            rows.append(("someone", event, None, kind, "{{" + ", ".join(pairs) + "}}"))
            expected[event] = tuple(f"of {key}" if key in present else None for key in keys)
    rows += [
        ("someone", "number", None, "app_close", '{{"purchase_id": 90210, "channel_id": null}}'),
        # One brace layer is removed, so a lopsided payload does not parse.
        ("someone", "lopsided", None, "app_open", '{"campaign_id": "spring"}}'),
        ("someone", "nothing", None, "app_open", None),
    ]
    expected |= {"number": (None, None, "90210"), "lopsided": (None,) * 3, "nothing": (None,) * 3}
    found = events.extract_attributes(clickstream(spark, rows)).collect()
    assert {r.eventId: (r.campaignId, r.channelId, r.purchaseId) for r in found} == expected


def test_parse_failures_name_their_reason(spark):
    rows = [
        ("u", "1", None, "app_open", "no braces here"),
        ("u", "2", None, "app_open", "{{broken"),
        ("u", "3", None, "app_open", "{{}}"),
        ("u", "4", None, "app_open", ""),
        ("u", "5", None, "view_item", "junk"),
        ("u", "6", None, "purchase", "{'purchase_id': 'p'}"),
        ("u", "7", None, "purchase", "{{broken}}"),
    ]
    out = {r.eventId: r.reason for r in events.attribute_parse_failures(clickstream(spark, rows)).collect()}
    assert out == {"1": "no_braces", "2": "no_braces", "6": "not_object", "7": "not_object"}
