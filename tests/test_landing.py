import os

from txwatch.operators.quality import json_field_inventory, malformed_lines

# Made-up landed lines and the (transaction_id, customer_id, amount_eur) expected
# of each; None where the line is no JSON object, "blank" where it gives no row.
LINES = [
    ('{"transaction_id": "TX1", "amount_eur": 125.40, "memo": "x, \\"amount_eur\\": 9"}', ("TX1", None, "125.40")),
    ('[{"transaction_id": "TX2"}]', None),
    ('{"transaction_id": "TX3", "amo', None),
    ("   ", "blank"),
    ('{"customer_id": "C9", "amount_eur": "12.00", "currency": null}', (None, "C9", "12.00")),
    ('{"amount_eur": "10.00", "device": {"amount_eur": 5, "customer_id": "D"}}', (None, None, "10.00")),
    ('{"transaction_id": "TX4"} trailing', None),
    ('{"transaction_id": "TX5"}] {}', None),
    ('{"transaction_id": "TX6"},0] x', None),
    ("{'transaction_id': 'TX7'}", None),
    ('{"transaction_id": "it\'s", "amount_eur": -1.50e3}', ("it's", None, "-1.50e3")),
    ('{"transaction_id": "a", "transaction_id": "b", "amount_eur": 1}', ("b", None, "1")),
    ('{"memo": "' + "long text " * 50_000 + '", "amount_eur": 7.0}', (None, None, "7.0")),
]


def test_audits_accept_only_whole_objects(spark):
    landed = spark.createDataFrame([("f", i, v) for i, (v, _) in enumerate(LINES)],
                                   "file_path string, line_no int, body string")
    found = {r.line_no: r.problem for r in malformed_lines(landed).collect()}
    assert found == {i: e or "not_object" for i, (_, e) in enumerate(LINES) if e in (None, "blank")}
    kinds = {(r.field, r.kind): (r.lines, r.files) for r in json_field_inventory(landed).collect()}
    assert kinds == {
        ("transaction_id", "string"): (3, 1), ("amount_eur", "number"): (4, 1), ("amount_eur", "string"): (2, 1),
        ("memo", "string"): (2, 1), ("customer_id", "string"): (1, 1), ("currency", "null"): (1, 1),
        ("device", "object"): (1, 1),
    }


# Made-up lines and the (channel, device) expected of each.
DETAILS = [
    ('{"channel": "web", "device": {"os": "a\\"b", "session": 12.50}}', ("web", ('a"b', "12.50"))),
    ('{"channel": 7.10, "device": {}}', ("7.10", (None, None))),
    ('{"channel": true, "device": "{\\"os\\": 1}"}', (None, None)),
    ('{"channel": {"channel": "x"}, "device": [{"os": "x"}]}', (None, None)),
    ('{"channel": ["a", "b"], "device": {"os": {"session": "y"}, "session": false}}', (None, (None, None))),
    ('{"device": null, "memo": "\\"channel\\": \\"no\\"", "channel": ""}', ("", None)),
    ('{"channel": " M\\u00e4rts :1 ", "x": {"device": {"os": "no"}}}', (" M\u00e4rts :1 ", None)),
    ('{"channel": "web", "dev', (None, None)),
    ("[1]", (None, None)),
]
