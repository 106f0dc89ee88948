"""Small versions of the service's tables, populated with edge-case rows.

All data is synthetic, including the deliberately corrupted audio files and request bodies.
"""

import json
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    riff_chunk,
    day,
    feature_row,
    sine_wave,
    encode_wav,
    write_rows,
)


def _noise(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).uniform(-0.4, 0.4, count)


def audio_files() -> list[tuple]:
    valid_wav = encode_wav(sine_wave(447) + _noise(6000) / 20)
    files = [
        ("03a01Wa.wav", 10, valid_wav),
        ("03a01Wa.copy.wav", 10, valid_wav),
        ("03a01Wa.retake.wav", 120, valid_wav[:-100]),
        ("03a01Fa.WAV", 20, encode_wav(sine_wave(220, rate=8000), rate=8000, bits=8)),
        (
            "03a01Fa.retake.wav",
            130,
            encode_wav(sine_wave(330, 4001, 44100), rate=44100, bits=24),
        ),
        ("08b02_Süd 1_Nb.wav", 140, encode_wav(_noise(5120), rate=48000, bits=32)),
        (
            "08b02_100%_[x]_Ta",
            30,
            encode_wav(np.zeros(3000), before=riff_chunk(b"LIST", b"odd")),
        ),
        ("08b02La.gz", 150, encode_wav([0.25], after=riff_chunk(b"LIST", b"tail"))),
        (
            "08b02Ea.wav",
            40,
            encode_wav(np.clip(8 * sine_wave(150, rate=1600), -1, 1), rate=1600),
        ),
        ("._03a01Aa.wav", 50, encode_wav(_noise(100, 1))),
        ("_3a01Aa.wav", 50, encode_wav(_noise(512, 2))),
        ("03A01wa.wav", 60, valid_wav),
        ("😀ü", 60, valid_wav),
        ("x", 60, b""),
        ("03a01Ab.wav", 160, encode_wav(_noise(800), channels=2)),
        ("03a01Ac.wav", 70, valid_wav[:30]),
        ("03a01Ad.wav", 70, encode_wav([])),
        ("03a01Ae.wav", 70, encode_wav(_noise(800), bits=32, encoding=3)),
        ("99z99Xx.txt", 80, b"no recording at all"),
    ]
    return [(name, day(day_offset), content) for name, day_offset, content in files]


def clip_features() -> list[dict]:
    emotions = ["wut", "wut", "angst", "Wut", "neutral "]
    vectors = np.random.default_rng(3).normal(size=(40, 180))
    rows = [
        feature_row(
            f"03a01_{n}_Wa", day(n * 5), emotions[n % 5], vectors[n], feature7=0.1
        )
        for n in range(23)
    ]
    edge_cases = [
        ("probe_Na", day(0), {}),
        ("probe_Na", day(31), {"feature12": None}),
        ("probe_Na", day(90), {"feature0": nan}),
        ("probe_Na", day(90) + timedelta(microseconds=1), {}),
        ("probe_Na", day(120), {"feature0": 9.0, "feature5": 9.0}),
        ("08_spoiled_Fa", day(1), {}),
        ("08_spoiled_Fa", day(2), {"feature140": -inf}),
        ("unlabelled", datetime(2025, 3, 9, 2, 30), {"emotion": None}),
        ("", day(3), {"feature179": inf}),
        ("x", day(3), {"feature100": 1e30}),
        (' "quoted", with\r\nbreaks\\ ', day(4), {}),
        ("😀Wa", day(4), {}),
        ("～Wa", day(4), {}),
    ]
    for vector, (filename, timestamp, overrides) in zip(vectors[23:], edge_cases):
        rows.append(
            feature_row(filename, timestamp, "angst", vector, feature7=0.1) | overrides
        )
    return [
        *rows,
        {"filename": "empty", "feature_ts": day(5), "emotion": "wut"},
        *rows[20:26],
    ]


def observations() -> list[tuple]:
    timestamps = [
        day(-1),
        day(0),
        day(30),
        day(31),
        day(90),
        day(90.01),
        day(400),
        None,
    ]
    lookups = [("probe_Na", timestamp) for timestamp in timestamps] + [
        (filename, day(100))
        for filename in ("PROBE_NA", None, "", "empty", "08_spoiled_Fa", "x")
    ]
    rows = [
        (n, *lookup, None if n % 4 == 0 else "wut") for n, lookup in enumerate(lookups)
    ]
    return rows + rows[1:3]


def asset_catalog() -> list[dict]:
    versions_by_asset = {
        ("data", "speech-features"): [
            "v1.0.9",
            "v1.0.10",
            "v1.0.010",
            "v1.0",
            "latest",
        ],
        ("data", "Speech-Features"): [
            "V1.0.2",
            "v1.0.3-rc1",
            "v1.0.4 ",
            "v1.0.5\n",
            "v١",
        ],
        ("data", "huge"): ["9" * 18, "1" + "0" * 18, "vv2", "1..2"],
        ("model", "emotion-classifier"): ["9", "10"],
        ("model", "odd"): ["v2.07"],
        ("entity", "unversioned"): ["draft"],
        ("feature_set", "speech-emotion"): ["v1.0.0", "v1.0.2", "1.0.1", "v1.0.01"],
        ("feature_set", "late start"): ["v1.0.1", "v1.0." + "9" * 30],
        ("feature_set", "full"): [f"v1.0.{n}" for n in range(11)],
    }
    rows = [
        {
            "kind": kind,
            "name": name,
            "version": version,
            "path": f"store/{name}/{version}",
        }
        for (kind, name), versions in versions_by_asset.items()
        for version in versions
    ]
    columns = [{"name": "filename"}, {"name": None}, None, {"name": "take"}]
    entities = [("filename", "9", columns), ("a", "b:2", columns)]
    entities += [("a:b", "1", []), ("n", "1", None)]
    rows += [
        dict(kind="entity", name=n, version=v, index_columns=c) for n, v, c in entities
    ]
    entity_refs = [
        "filename:9",
        "filename:9",
        "a:b:1",
        "a:b:2",
        "n:1",
        "gone:1",
        "filename",
        None,
    ]
    rows += [
        {
            "kind": "feature_set",
            "name": "linked",
            "version": "v1.0.0",
            "entities": entity_refs,
        },
        {
            "kind": "feature_set",
            "name": "linked",
            "version": "v2",
            "entities": [],
            "stage": "Old",
        },
    ]
    return [row | {"created_at": day(0)} for row in rows + rows[-6:] + rows[:2]]


def tracked_runs() -> list[tuple]:
    grid_params = [
        ("activation", "relu"),
        ("alpha", "1e-3"),
        ("epsilon", "0.00000001"),
        ("hidden_layer_sizes", "360.0"),
        ("learning_rate", "constant"),
        ("solver", "sgd"),
    ]
    runs = [
        (n, 1, "random", "RUNNING", [("activation", "tanh")]) for n in range(1, 14)
    ] + [
        (20, 2, "grid", "FINISHED", grid_params),
        (
            21,
            2,
            "grid",
            "FINISHED",
            [*grid_params, ("activation", "tanh"), (None, "nameless")],
        ),
        (22, 2, "grid", "FAILED", [*grid_params, ("solver", "adam")]),
        (23, 2, "grid", "FINISHED", [*grid_params, ("alpha", "small")]),
        (24, 3, "grid", "FINISHED", [*grid_params, ("activation", None)]),
        (25, 3, "grid", "FINISHED", None),
        (26, None, "grid", "FINISHED", []),
    ]
    return [
        (run_id, f"study {run_id % 2}", sweep_id, kind, status, day(0), None, params)
        for run_id, sweep_id, kind, status, params in runs
    ]


def run_metrics() -> list[tuple]:
    rng = np.random.default_rng(4)
    values = [0.0, 0.25, 0.5, 0.5, 0.625, 0.75, 1.0, 0.1, 0.2, 0.3, None, nan, inf]
    curve_keys = list(product(range(13), ("precision", "loss"), range(13), [None]))
    fold_keys = [
        (run_id, metric, step, size)
        for run_id in (1, 2, 20, 21, 24, 26, 99)
        for metric in ("cv_score", "fit_time", "kfold_score", "test_score")
        for step in range(-1, 6)
        for size in (None, 40)
    ]
    return [
        (*metric_key, values[rng.integers(len(values))], day(int(rng.integers(2))))
        for metric_key in curve_keys + fold_keys
        for _ in range(rng.integers(1, 4))
    ]


def run_predictions() -> list[tuple]:
    label_pairs = {
        (1, "standard"): [("wut", "wut")] + [("wut", "Wut")] * 31,
        (1, "minmax"): [("wut", "wut")] * 3 + [("angst", "wut")] * 29,
        (2, "standard"): [("ekel", "ekel"), ("ekel", None), (None, "angst")],
        (3, "standard"): [(None, None)],
        (99, "standard"): [("wut", "angst")],
    }
    filenames = ["03a01Wa", "0", "", "99x", "08b"]
    return [
        (*group, filenames[n % 5], *pair)
        for group in label_pairs
        for n, pair in enumerate(label_pairs[group])
    ]


def stored_models() -> list[tuple]:
    rng = np.random.default_rng(5)
    models = [
        (1, "emotion-classifier", 9, "tanh", ["angst", "wut"], 3),
        (2, "emotion-classifier", 10, "relu", ["wut", "angst", "neutral"], 8),
        (-3, "emotion lite/ü", 11, "logistic", ["wut", "ekel"], 1),
    ]
    rows = []
    for *metadata, classes, hidden_units in models:
        shapes = (
            180,
            180,
            (180, hidden_units),
            hidden_units,
            (hidden_units, len(classes)),
            len(classes),
        )
        rows.append(
            (*metadata, classes, *(rng.normal(size=shape).tolist() for shape in shapes))
        )
    return rows


def scoring_requests() -> list[tuple]:
    vectors = np.random.default_rng(6).normal(size=(5, 180)).tolist()
    vector_json = json.dumps(vectors[0])
    vector_tail_json = json.dumps(vectors[1][1:])[1:]
    bodies = [
        json.dumps({"data": vectors}),
        json.dumps({"note": {"data": 1}, "data": [[1] * 180]}, indent=1),
        f'{{"data": "first", "data": [{vector_json}]}}',
        f'{{"data": [{vector_json}], "data": "last"}}',
        f'{{"data": [{vector_json}]}} trailing',
        f'{{"data": [{vector_json}], "other": NaN}}',
        f'{{"data": [{vector_json}, [1, 2]]}}',
        f'{{"data": [{vector_json}, null]}}',
        f"{{'data': [{vector_json}]}}",
        f'{{"Data": [{vector_json}]}}',
        f'{{"data": {vector_json}}}',
        f'[{{"data": [{vector_json}]}}]',
        f'{{"data": [{vector_json}',
        *(
            f'{{"data": [[{literal}, {vector_tail_json}]}}'
            for literal in ("null", "NaN", '"1"', "true", "1e999", "-0")
        ),
        '{"data": []}',
        "[" * 100_000,
        "",
        None,
    ]
    targets = [
        ("app", None),
        ("app", "green"),
        ("app", "idle"),
        ("app", "Blue"),
        ("App", None),
    ]
    targets += [("off", None), ("off", "blue")]
    requests = [("app", None, body) for body in bodies] + [
        (*target, bodies[0]) for target in targets
    ]
    start = datetime(2025, 3, 9, 1, 55)
    rows = [
        (
            n,
            endpoint,
            deployment,
            n % 3 or None,
            start + timedelta(seconds=30 * n),
            body,
        )
        for n, (endpoint, deployment, body) in enumerate(requests)
    ]
    return rows + rows[:5]


def clip_prosody() -> list[tuple]:
    measurements = [
        ("probe_Na", 0, 100.0),
        ("probe_Na", 90.005, nan),
        ("x", 100, 90.0),
        (" x", 1, None),
    ]
    rows = [
        (name, pitch, 1.0, -20.0, 4.0, 2, "", day(day_offset))
        for name, day_offset, pitch in measurements
    ]
    return rows + rows[:1]


def request_labels() -> list[tuple]:
    deployments = "blue", "green", "idle", "Blue", None
    labels = [
        (0, position, deployment, "wut", 1)
        for position, deployment in enumerate(deployments)
    ]
    labels += [
        (0, 0, "green", "angst", 2),
        (0, 2, "idle", None, 3),
        (0, 1, "blue", "ekel", 0),
    ]
    labels += [
        (0, -1, "blue", "wut", 1),
        (0, 5, "blue", "wut", 1),
        (1, 0, "blue", "Wut", 1),
    ]
    labels += [(request_id, 0, "blue", "wut", 1) for request_id in (2, 3, 27, 29, 99)]
    rows = [(*label, day(day_offset)) for *label, day_offset in labels]
    return rows + rows[:3]


def write_edge_case_tables(output_dir: Path) -> None:
    tables = {
        "speakers": [("03", 0, 31), ("08", None, None), ("10", 1, 40)],
        "sentences": [("a01", "Grüß „Gott“", None), ("b02", "Guten Tag", "Good day")],
        "deployments": [
            ("app", "blue", 1, 60),
            ("app", "green", 2, 40),
            ("app", "idle", -3, 0),
            ("off", "blue", -3, 0),
        ],
    }
    builders = (
        audio_files,
        clip_features,
        observations,
        asset_catalog,
        tracked_runs,
        run_metrics,
        run_predictions,
        stored_models,
        scoring_requests,
        clip_prosody,
        request_labels,
    )
    for name, rows in (
        tables | {builder.__name__: builder() for builder in builders}
    ).items():
        write_rows(output_dir / f"{name}.parquet", name, rows)

    base_date = datetime(1998, 1, 1)
    orders = [(1, -30, 1.0), (1, -29, 2.0), (1, -0.1, nan), (1, 0, 8.0), (1, 0.9, None)]
    orders += [
        (1, 29.9, 16.0),
        (1, 30, 32.0),
        (2, 5, inf),
        (None, 5, 1.0),
        (2, None, 1.0),
    ]
    customer_keys, day_offsets, prices = zip(*orders)
    dates = [
        None if day_offset is None else base_date + timedelta(day_offset)
        for day_offset in day_offsets
    ]
    table = pa.table(
        {"o_custkey": customer_keys, "o_orderdate": dates, "o_totalprice": prices}
    )
    pq.write_table(table, output_dir / "orders.parquet")
