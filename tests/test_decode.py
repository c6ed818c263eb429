"""Tests for payload decoding. The invalid payloads are synthetic test data."""

from __future__ import annotations

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightcount.operators.decode import PayloadFields, decode, parse_organisations
from sightcount.plans.payloads.audits import payload_field_profile
from sightcount.sources.captures import read_decoded
from tests.support import (
    assert_same_rows,
    make_message,
    collect_sorted_rows,
    write_tables,
)

NULL_FIELDS = (None, None, None, None)

# payload: (status, device_id, event_time, org_text, faces)
CASES = {
    None: ("blank", *NULL_FIELDS),
    "": ("blank", *NULL_FIELDS),
    " \t\r\n": ("blank", *NULL_FIELDS),
    " null\n": ("blank", *NULL_FIELDS),
    "null x": ("malformed", *NULL_FIELDS),
    "\x0c": ("malformed", *NULL_FIELDS),
    "123": ("malformed", *NULL_FIELDS),
    '[{"cameraId":"q"}]': ("malformed", *NULL_FIELDS),
    "{bad": ("malformed", *NULL_FIELDS),
    "\ufeff{}": ("malformed", *NULL_FIELDS),
    '{"cameraId":NaN}': ("malformed", *NULL_FIELDS),
    '{"cameraId":007}': ("malformed", *NULL_FIELDS),
    '{"cameraId":"c",}': ("malformed", *NULL_FIELDS),
    '{cameraId:"c"}': ("malformed", *NULL_FIELDS),
    '{"x":"raw\ttab","cameraId":"c","captureTime":1,"orgIds":""}': (
        "malformed",
        *NULL_FIELDS,
    ),
    '{"cameraId":"c","captureTime":1,"orgIds":"","captureFaces":[]': (
        "malformed",
        *NULL_FIELDS,
    ),
    "{}": ("readable", "", "0", "", None),
    '{"cameraID":"c","relay":{"cameraId":"hub"}}': ("readable", "", "0", "", None),
    '{"cameraId":7,"captureTime":"x","orgIds":[ "a", 1 ]}': (
        "readable",
        "7",
        "x",
        '["a",1]',
        None,
    ),
    '{"cameraId":"a","cameraId":"b"}': ("readable", "b", "0", "", None),
    '{"cameraId":null,"cameraId":"b"}': ("readable", "b", "0", "", None),
    '{"cameraId":"a","cameraId":null}': ("null_header", None, "0", "", None),
    '{"captureTime":null,"captureFaces":3}': ("null_header", "", None, "", None),
    '{"orgIds":null,"captureFaces":null}': ("readable", "", "0", None, None),
    '{"camera\\u0049d":"\\u00e9\\t","_misfit":1}': ("readable", "é\t", "0", "", None),
    "{'cameraId':'s\"q','captureFaces':[{'vids':['y']}]}": (
        "readable",
        's"q',
        "0",
        "",
        [["y"]],
    ),
    '{"captureFaces":[{"vids":["y"]}]} }x': ("readable", "", "0", "", [["y"]]),
    '{"captureFaces":{"vids":["z"]}}': ("readable", "", "0", "", [["z"]]),
    '{"captureFaces":" [{\\"vids\\":[5]}]"}': ("readable", "", "0", "", [["5"]]),
    '{"captureFaces":[null,{},{"vids":"v"},{"vids":[]}]}': (
        *("readable", "", "0", ""),
        [None, None, None, []],
    ),
    '{"captureFaces":[{"vids":[{"b": 1,"a":2},[1, 2],true,null,""]}]}': (
        *("readable", "", "0", ""),
        [['{"b":1,"a":2}', "[1,2]", "true", None, ""]],
    ),
    '{"captureFaces":[{"vids":["a"],"vids":3},{"vids":3,"vids":["b"]},{"vids":"[1]"}]}': (
        *("readable", "", "0", ""),
        [None, ["b"], None],
    ),
    '{"captureFaces":[{"vids":["a"],"vids":"[x"},{"vids":["a"],"vids":"[\\"a\\"]"}]}': (
        *("readable", "", "0", ""),
        [None, None],
    ),
    '{"cameraId":"😀","captureTime":1,"orgIds":["a😀"],"captureFaces":[{"vids":[{"𝄞":1}]}]}': (
        *("readable", "😀", "1", '["a😀"]'),
        [['{"𝄞":1}']],
    ),
    r'{"orgIds":["\\\ud83d\ude00\n"]}': ("readable", "", "0", r'["\\😀\n"]', None),
    r'{"orgIds":"[\"\\uD83D\\uDE00\"]"}': (
        "readable",
        "",
        "0",
        r'["\uD83D\uDE00"]',
        None,
    ),
    '{"captureFaces":3,"captureFaces":[]}': ("readable", "", "0", "", []),
    '{"captureFaces":[],"captureFaces":3}': ("bad_array", "", "0", "", None),
    '{"captureFaces":[3,{"vids":["k"]}]}': ("bad_array", "", "0", "", None),
    '{"captureFaces":[[]]}': ("bad_array", "", "0", "", None),
    '{"captureFaces":""}': ("bad_array", "", "0", "", None),
    '{"captureFaces":"null"}': ("bad_array", "", "0", "", None),
    '{"captureFaces":"[{\\"vids\\":[nul]}]"}': ("bad_array", "", "0", "", None),
}


def decoded(spark, payloads, *columns, fields=PayloadFields()):
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "no int, payload string"
    )
    captures_df = decode(messages_df, with_orgs=True, fields=fields)
    return [row[1:] for row in collect_sorted_rows(captures_df.select("no", *columns))]


def test_decodes_all_payload_variants(spark):
    rows = decoded(
        spark, CASES, "status", "device_id", "event_time", "org_text", "faces"
    )
    assert dict(zip(CASES, rows)) == CASES


def test_face_defects_report_reason_for_missing_ids(spark):
    faces = [
        None,
        {},
        {"vids": None},
        {"VIDS": []},
        {"vids": "[1]"},
        {"vids": {}},
        {"vids": []},
    ]
    [(defects,)] = decoded(spark, [json.dumps({"captureFaces": faces})], "face_defects")
    assert defects == [
        "null_face",
        "no_vids",
        "no_vids",
        "no_vids",
        "not_array",
        "not_array",
        None,
    ]


def test_field_names_are_configurable(spark):
    fields = PayloadFields(
        device="gate.id", time="t", orgs="o", faces="cars", ids="plates"
    )
    payloads = [
        '{"gate.id":"g","t":5,"o":"x","cars":[{"plates":["p"]}]}',
        '{"cars":{"plates":[1]}}',
    ]
    rows = decoded(spark, payloads, "device_id", "event_time", "faces", fields=fields)
    assert rows == [("g", "5", [["p"]]), ("", "0", [["1"]])]


def test_parses_organisations_from_array_or_comma_separated_string(spark):
    values = [["a", None, "", "a", 7, "b,c"], "a,,b, a", '["a","b"]', 7, None, []]
    payloads = [json.dumps({"orgIds": value}) for value in values]
    rows = decoded(spark, payloads, parse_organisations())
    assert [orgs for (orgs,) in rows] == [
        *(["a", "7", "b,c"], ["a", "b", " a"], ['["a"', '"b"]']),
        *(["7"], None, []),
    ]


def text_of(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_leading_json(text):
    try:
        return json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))[0]
    except ValueError:
        return None


def decode_in_python(body):
    if not isinstance(body, dict):
        return ("malformed", *NULL_FIELDS)
    device_id = text_of(body.get("cameraId", ""))
    event_time = text_of(body.get("captureTime", "0"))
    raw_faces = body.get("captureFaces")
    faces = raw_faces
    if isinstance(raw_faces, str):
        faces = parse_leading_json(raw_faces)
    if isinstance(faces, dict):
        faces = [faces]
    faces_valid = isinstance(faces, list) and all(
        isinstance(face, dict | None) for face in faces
    )
    id_lists = None
    if faces_valid:
        raw_id_lists = [(face or {}).get("vids") for face in faces]
        id_lists = [
            list(map(text_of, ids)) if isinstance(ids, list) else None
            for ids in raw_id_lists
        ]
    if device_id is None or event_time is None:
        status = "null_header"
    else:
        status = "readable" if faces_valid or raw_faces is None else "bad_array"
    return status, device_id, event_time, text_of(body.get("orgIds", "")), id_lists


SCALARS = (
    st.none() | st.booleans() | st.integers() | st.text("a \t\"'\\é東😀", max_size=3)
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=3) | st.dictionaries(st.just("vids"), SCALARS)
)
FACE = st.fixed_dictionaries(
    {}, optional={"vids": st.lists(VALUES, max_size=3) | VALUES}
)
FACES = st.lists(FACE | st.none(), max_size=3) | FACE
BODIES = st.fixed_dictionaries(
    {},
    optional={
        "cameraId": VALUES,
        "captureFaces": FACES | FACES.map(json.dumps) | VALUES,
        "captureTime": VALUES,
        "orgIds": VALUES,
    },
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    bodies=st.lists(BODIES, min_size=80, max_size=80), indent=st.sampled_from([None, 1])
)
def test_matches_python_reference_decoder(spark, bodies, indent):
    payloads = [json.dumps(body, indent=indent) for body in bodies]
    rows = decoded(
        spark, payloads, "status", "device_id", "event_time", "org_text", "faces"
    )
    assert rows == [decode_in_python(body) for body in bodies]


def test_matches_python_reference_decoder_on_corrupt_payloads(spark):
    rng = random.Random(5)

    def corrupt(text):
        position = rng.randrange(1, len(text))
        replacement = rng.choice([*'{}[]",:\\ \tx', "", "null"])
        return (
            text[:position]
            + replacement
            + text[position + rng.choice([0, 1, 3, 200]) :]
        )

    faces = [{"vids": ["a", None, [True]], "q": [7]}, None, {"q": {}, "vids": "b"}]
    header = {"cameraId": "c", "captureTime": 17, "orgIds": ["o"]}
    payloads = [
        corrupt(json.dumps({**header, "captureFaces": faces})) for _ in range(3_000)
    ]
    payloads += [
        json.dumps({**header, "captureFaces": corrupt(json.dumps(faces))})
        for _ in payloads
    ]
    rows = decoded(
        spark, payloads, "status", "device_id", "event_time", "org_text", "faces"
    )
    assert rows == [
        decode_in_python(parse_leading_json(payload)) for payload in payloads
    ]


def test_omitting_organisations_preserves_other_columns(spark, odd_dir):
    expected_df = read_decoded(spark, odd_dir, with_orgs=True).drop("org_text")
    assert expected_df.exceptAll(read_decoded(spark, odd_dir)).isEmpty()


def test_field_profile_infers_types_regardless_of_quote_style(spark, tmp_path):
    payload = """{'a':'7', "b":7, "it's":"[1]", 'q"':[1], "":"\\\\", "n":null, "n":false} "x":{"""
    long_payload = json.dumps({"a": '\\"' * 50_000})
    rows = [
        make_message(0, payload),
        make_message(1, long_payload),
        make_message(2, long_payload[:-2]),
        make_message(3, "{}"),
    ]
    profile_df = payload_field_profile(
        spark, write_tables(tmp_path, capture_messages=rows)
    )
    expected = {
        "": "string",
        "b": "number",
        "it's": "string",
        "n": "boolean",
        'q"': "array",
    }
    assert_same_rows(
        profile_df.select("field_name", "json_type", "share"),
        [("a", "string", 2 / 3), *((*field, 1 / 3) for field in expected.items())],
    )
