"""Small edge-case tables for each schema: nulls, NaN, ties, duplicates, hot keys, large IDs and malformed text.

All values are synthetic, including the license plate numbers and the corrupted lines.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import SCHEMAS

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
FACE_FILES = [
    "a.jpg",
    "A.jpg",
    'b, "c".jpg',
    "лицо.jpg",
    "half.jpg",
    "flat.jpg",
    "unsized.jpg",
    "absent.jpg",
]
CAR_FILES = [
    "plates/test/19.jpg",
    "plates/test/198.jpg",
    "plates/test/a.b.png",
    "plates/train/1.jpg",
]
CAR_FILES += ["contest/test/x", "loose"]


def _random_ids(rng: random.Random, n: int) -> list[int]:
    """Generate sorted, non-contiguous IDs, including negative values and values far beyond the 32-bit range."""
    return sorted(
        rng.sample(range(-50, 20 * n), n - n // 4)
        + rng.sample(range(1 << 61, 1 << 62), n // 4)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(minutes=rng.randrange(600))


def _maybe_replace(rng: random.Random, value, *replacements, share: float = 0.1):
    return rng.choice(replacements) if rng.random() < share else value


def _maybe_corrupt(
    rng: random.Random,
    values: list,
    invalid_values=NON_FINITE_VALUES,
    share: float = 0.1,
) -> list | None:
    corrupted = [*values[:-1], rng.choice(invalid_values)]
    return _maybe_replace(
        rng,
        values,
        None,
        [],
        values[:-1],
        values + values[:1],
        corrupted,
        corrupted[::-1],
        share=share,
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 2)
    )


def _random_vectors(rng: random.Random, n: int, dim: int) -> list[list | None]:
    centroids = [[rng.gauss(0, 1) for _ in range(dim)] for _ in range(12)]
    vectors = []
    for _ in range(n):
        centroid = rng.choice(centroids)
        noisy_vector = [x + rng.gauss(0, 0.15) for x in centroid]
        vector = _maybe_replace(
            rng,
            noisy_vector,
            [0.0] * dim,
            [x * 0.5 for x in centroid],
            [-x for x in centroid],
        )
        vectors.append(
            _maybe_corrupt(rng, _maybe_replace(rng, vector, centroids[0], share=0.3))
        )
    return vectors


def _feature_vectors(rng: random.Random) -> list[tuple]:
    rows = []
    for vec_id, features in zip(_random_ids(rng, 400), _random_vectors(rng, 400, 32)):
        response = _maybe_replace(
            rng,
            _maybe_replace(rng, rng.gauss(3, 2), *NON_FINITE_VALUES),
            None,
            share=0.2,
        )
        rows.append(
            (
                vec_id,
                _maybe_replace(rng, 7, *range(30), 1 << 40, share=0.5),
                features,
                response,
                _random_timestamp(rng),
            )
        )
    return rows


def _embeddings(rng: random.Random) -> list[tuple]:
    return [
        (vec_id, vector, None)
        for vec_id, vector in zip(_random_ids(rng, 160), _random_vectors(rng, 160, 64))
    ]


def _lineitem(rng: random.Random) -> list[tuple]:
    order_keys = _random_ids(rng, 40)
    part_keys = [None, 5, 5 + (1 << 18), -1, (1 << 18) - 1, *_random_ids(rng, 20)]
    quantities = [
        _maybe_replace(rng, float(rng.randint(-2, 9)), *NON_FINITE_VALUES)
        for _ in range(150)
    ]
    rows = _with_duplicates(
        rng,
        [
            (rng.choice(order_keys), rng.choice(part_keys), quantity)
            for quantity in quantities
        ],
    )
    return [*rows, (-77, None, 1.0), (-78, 5, 2.0), (-78, 5 + (1 << 18), -2.0)]


def _perf_series(rng: random.Random) -> list[tuple]:
    invalid_editions = (None, "", " ", "13/2001", "0/2001", "6/01", "006/2001")
    invalid_editions += ("06/2001\n", "\t06/2001", '"a", b\\', "x\r\ny")
    rows = []
    for list_id, length in zip(_random_ids(rng, 8), (1, 2, 3, 12, 14, 20, 40, 150)):
        for row_no in range(length):
            month = rng.choice((6, 11))
            year = rng.randrange(1993, 2021)
            edition = _maybe_replace(
                rng,
                rng.choice((f"{month:02}/{year}", f" {month}/{year}  ")),
                *invalid_editions,
            )
            top_perf = math.exp(
                0.7 * min(year - 1993, 20) + 0.2 * (year - 1993) + rng.gauss(0, 0.2)
            )
            metrics = [
                _maybe_replace(rng, value, 0.0, -1.0, *NON_FINITE_VALUES)
                for value in (top_perf, 0.1, top_perf * 30)
            ]
            rows.append((list_id, row_no * 3, edition, *metrics))
    rows += [
        (3, -i, edition, 1.0, 2.0, 3.0) for i, edition in enumerate(invalid_editions, 1)
    ]
    return _with_duplicates(rng, rows + [(-99, 0, "1/2000", None, None, None)])


def _loss_log(rng: random.Random) -> list[tuple]:
    rows = []
    for entry_id in _random_ids(rng, 400):
        training_id = _maybe_replace(rng, 7, *range(25), share=0.6)
        loss = (
            0.5
            if training_id % 4 == 0
            else _maybe_replace(rng, rng.randrange(1, 9) / 8, *NON_FINITE_VALUES)
        )
        batch_fields = (
            rng.randrange(5),
            rng.choice(("train", "val")),
            rng.randrange(3),
            rng.choice((256, 17)),
        )
        rows.append(
            (entry_id, training_id, *batch_fields, loss, _random_timestamp(rng))
        )
    return _with_duplicates(rng, rows)


def _image_files(rng: random.Random) -> list[tuple]:
    sizes = [
        (200, 300),
        (333, 127),
        (128, 128),
        (64, 90),
        (261, 256),
        (0, 50),
        (None, 80),
    ]
    faces = [
        (
            f"faces/{split}/images/{name}",
            *size,
            [rng.randrange(256) for _ in range(192)],
        )
        for split in ("train", "test")
        for name, size in zip(FACE_FILES, sizes)
    ]
    faces += [
        ("faces/test/images/short.jpg", 9, 9, [1] * 191),
        ("faces/gap.jpg", 9, 9, [None] + [1] * 191),
    ]
    other_paths = [
        *CAR_FILES[:4],
        "plates/test/19.bmp",
        "plates/test/19.jpg.bak",
        "plates/test/old/5.jpg",
        "notes",
        "/root",
    ]
    cars = [(path, 120, 90, None) for path in other_paths] + [
        ("plates/test/0.jpg", 0, 5, None)
    ]
    return [
        (path, rng.randrange(1 << 40), *rest, _random_timestamp(rng))
        for path, *rest in faces + cars
    ]


def _landmark_lines(rng: random.Random) -> list[tuple]:
    def make_annotation(name: str, *trailing: str) -> str:
        return "\t".join(
            [
                name,
                *(str(rng.randrange(-20, 300)) for _ in range(1942 - len(trailing))),
                *trailing,
            ]
        )

    def make_request(name: str, *trailing: object, sep: str = ", ") -> str:
        return f"{name}\t[{sep.join(map(str, [*rng.choices(range(971), k=30 - len(trailing)), *trailing]))}]"

    edge_case_numbers = (
        "+5",
        "-32768",
        "007",
        "32768",
        "1.0",
        "1e2",
        " 4",
        "",
        "-",
        "4-",
        "٤",
        "NaN",
        "1\r\n2",
    )
    annotations = [
        make_annotation(name) for name in FACE_FILES + [FACE_FILES[0]] * 8
    ] + [f" \t{make_annotation('A.jpg')}\t\r\n"]
    annotations += [
        make_annotation(FACE_FILES[2], number, "1") for number in edge_case_numbers
    ]
    annotations += [
        None,
        "",
        " \t ",
        "a.jpg",
        make_annotation("a.jpg") + "\t1",
        make_annotation("a.jpg")[:900],
    ]
    edge_case_indices = (
        0,
        970,
        "-0",
        971,
        -1,
        10**30,
        1.0,
        "01",
        '"1"',
        "null",
        "[1]",
        "1,",
        "1, 2",
        "+1",
    )
    requests = [make_request(name) for name in FACE_FILES + FACE_FILES[:2]] + [
        make_request("a.jpg", index) for index in edge_case_indices
    ]
    requests += [
        make_request("A.jpg", sep=",") + " \r",
        make_request("a.jpg") + "x",
        make_request("a.jpg") + "\t1",
        None,
        "",
        "a.jpg",
    ]
    requests += ["a.jpg\t[]", "a.jpg\t [ 1 ]", "a.jpg\tlist(range(30))"]

    rows = [(1, "other.csv", make_annotation("a.jpg"))]
    for source, lines in (
        ("landmarks.csv", annotations),
        ("test_points.csv", requests),
    ):
        rng.shuffle(lines)
        rows += [(0, source, "file_name\tfields")] + [
            (i * i << 20, source, line) for i, line in enumerate(lines, 1)
        ]
    return rows


def _landmark_preds(rng: random.Random) -> list[tuple]:
    invalid_points = (
        None,
        {"x": 1.0, "y": None},
        {"x": math.nan, "y": 1.0},
        {"x": 1.0, "y": -math.inf},
    )
    rows = []
    for pred_id in _random_ids(rng, 70):
        points = [
            {"x": rng.randrange(-80, 520) / 4, "y": rng.randrange(-80, 520) / 4}
            for _ in range(971)
        ]
        path = f"faces/{rng.choice(('train', 'test'))}/images/{rng.choice(FACE_FILES)}"
        model = rng.choice(("deep", "Deep", "a/b=c d"))
        rows.append(
            (
                pred_id,
                path,
                model,
                _maybe_corrupt(rng, points, invalid_points, share=0.25),
                _random_timestamp(rng),
            )
        )
    return rows


def _plate_marks(rng: random.Random) -> list[tuple]:
    def make_plate() -> object:
        box = [
            [rng.randrange(-2, 14) * 10, rng.randrange(-2, 11) * 10] for _ in range(4)
        ]
        invalid_corners = (
            [1, 2.0],
            [1, "2"],
            [1, None],
            [1],
            [1, 2, 3],
            None,
            [1, True],
        )
        edge_case_boxes = (
            None,
            "box",
            box[:3],
            box + box[:1],
            [box[0]] * 4,
            *([*box[:3], corner] for corner in invalid_corners),
        )
        edge_case_texts = (
            None,
            5,
            ["A"],
            "",
            "a123bc77",
            "А123ВС77",
            "A123BC77\n",
            "A 1\U0001f697",
            "Z000ZZ000",
        )
        fields = {
            "box": _maybe_replace(rng, box, *edge_case_boxes, share=0.3),
            "text": _maybe_replace(rng, "A1", *edge_case_texts, share=0.5),
        }
        return _maybe_replace(rng, fields, None, 3, [], {"box": box})

    records = [
        json.dumps(
            {
                "extra": {"file": 1},
                "nums": [make_plate() for _ in range(rng.randrange(6))],
                "file": rng.choice(CAR_FILES),
            },
            indent=rng.choice((None, 1)),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(60)
    ]
    int_max = 2**31 - 1
    oversized_box = [
        [-int_max, -int_max],
        [int_max, int_max - 9],
        [int_max, int_max],
        [-int_max, -int_max + 40],
    ]
    records += [
        json.dumps(
            {"file": CAR_FILES[0], "nums": [{"box": oversized_box, "text": "X"}]}
        )
    ]
    valid_json = '{"file": "x", "nums": []}'
    records += [
        None,
        "",
        "null",
        "7",
        '""',
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        valid_json + "]",
    ]
    records += [
        f"{valid_json},{valid_json}",
        f" \n{valid_json}\t",
        valid_json.replace('"', "'"),
        '{"file": 1, "nums": []}',
    ]
    records += [
        '{"file": null, "nums": []}',
        '{"nums": {"file": "y"}, "file": "x"}',
        '{"file": "", "nums": "[]"}',
    ]
    rng.shuffle(records)
    return list(zip(_random_ids(rng, len(records)), records))


def _plate_detections(rng: random.Random) -> list[tuple]:
    def make_logits() -> list | None:
        steps = [[float(rng.randrange(6)) for _ in range(23)] for _ in range(20)]
        invalid_steps = (
            None,
            [0.0] * 22,
            *([0.0] * 22 + [value] for value in NON_FINITE_VALUES),
        )
        return _maybe_corrupt(
            rng,
            _maybe_replace(rng, steps, [[0.0] * 23] * 20),
            invalid_steps,
            share=0.25,
        )

    rows = []
    for det_id in _random_ids(rng, 120):
        box = [
            _maybe_replace(
                rng, rng.randrange(-2, 13) * 10.0, -0.5, 0.75, 10.5, math.nan, math.inf
            )
            for _ in range(4)
        ]
        corners = [[rng.randrange(-1, 4), rng.randrange(-1, 4)] for _ in range(4)]
        outputs = (
            rng.choice((1, 1, 2, None)),
            _maybe_replace(
                rng,
                0.97,
                0.95,
                0.93,
                0.9,
                0.6,
                0.5,
                0.99,
                1.0,
                *NON_FINITE_VALUES,
                share=0.6,
            ),
            _maybe_corrupt(rng, corners, (None, [1], [1, None], [1, 2, 3]), share=0.4),
        )
        path = _maybe_replace(
            rng,
            rng.choice(CAR_FILES),
            *(f"plates/test/{i}.jpg" for i in range(20)),
            share=0.3,
        )
        rows.append(
            (
                det_id,
                path,
                *box,
                *outputs,
                make_logits(),
                make_logits(),
                _random_timestamp(rng),
            )
        )
    return _with_duplicates(rng, rows)


def _card_draws(rng: random.Random) -> list[tuple]:
    rows = []
    for hand_no in _random_ids(rng, 240):
        table_id = _maybe_replace(rng, 7, 1, 1, 1, 1, 2, 3, 4, 1 << 50, share=0.6)
        for seq in range(rng.choice((1, 4, 4, 4, 5, 6, 8))):
            holder = (
                ("dealer", "player")[seq % 2]
                if seq < 4
                else rng.choice(("dealer", "player"))
            )
            cause = _maybe_replace(
                rng, "deal" if seq < 4 else "hit", "double", share=0.05
            )
            card = _maybe_replace(
                rng, rng.choice((1, 10, rng.randint(1, 10))), None, share=0.02
            )
            cards_remaining = (
                52 if table_id == 1 else _maybe_replace(rng, 15, 14, share=0.03)
            )
            draw_fields = (
                holder,
                cause,
                rng.random() < 0.7,
                card,
                cards_remaining,
                _random_timestamp(rng),
            )
            rows.append(
                (
                    table_id,
                    hand_no,
                    seq * 2 - 1,
                    rng.choice(("bold", "shy", None)),
                    *draw_fields,
                )
            )
    return _with_duplicates(rng, rows)


def _agent_steps(rng: random.Random) -> list[tuple]:
    states = [
        "4|1|0",
        "18|2|1",
        "19|2|0|-0.5",
        "21|10|0",
        "07|3|0",
        "123|1|0",
        "19",
        "",
        " 5|1|0",
    ]
    rows = []
    for step_id in _random_ids(rng, 2200):
        agent_id = _maybe_replace(rng, 7, *range(12), 1 << 45, share=0.3)
        n_actions = 2 + agent_id % 2
        hyperparams = (
            rng.choice((1e-6, 0.1, 0.0008, None)),
            rng.choice((0.1, 1.0)),
            rng.choice((0.0, 0.7, math.nan)),
        )
        phase = (
            "test"
            if agent_id == 3
            else (
                "train"
                if agent_id == 4
                else _maybe_replace(rng, "train", "test", share=0.25)
            )
        )
        reward = _maybe_replace(
            rng, rng.choice((-2.0, -1.0, -1.0, 0.0, 1.0, 1.5)), *NON_FINITE_VALUES
        )
        state, next_state = (
            _maybe_replace(rng, rng.choice(states), f"9|{rng.randrange(40)}")
            for _ in range(2)
        )
        acted_at = _random_timestamp(rng)
        delay = _maybe_replace(
            rng,
            timedelta(seconds=5),
            *(timedelta(minutes=m) for m in (-3, 59, 60, 61, 900)),
            share=0.3,
        )
        agent_fields = (
            agent_id,
            rng.randrange(300),
            "idle" if agent_id == 4 else f"rules{n_actions}",
            n_actions,
            *hyperparams,
        )
        transition = (
            state,
            rng.randrange(n_actions),
            reward,
            _maybe_replace(rng, next_state, None),
            rng.random() < 0.55,
        )
        rows.append(
            (step_id, *agent_fields, phase, *transition, acted_at, acted_at + delay)
        )
    return _with_duplicates(rng, rows)


def _board_moves(rng: random.Random) -> list[tuple]:
    shapes = [
        (3, 3, 3),
        (3, 3, 3),
        (3, 5, 3),
        (4, 2, 2),
        (1, 1, 1),
        (4, 1, 2),
        (2, 2, 3),
        (9, 9, 4),
    ]
    rows = []
    for game_id in _random_ids(rng, 180):
        run_id = _maybe_replace(rng, 0, *range(len(shapes)), share=0.7)
        n_rows, n_cols, _ = shapes[run_id]
        settings = (
            run_id,
            rng.choice(("dqn", "dueling", "random")),
            rng.randrange(3),
            rng.choice((0, 0, 1, -1)),
        )
        cells = [
            divmod(cell, n_cols)
            for cell in rng.sample(range(n_rows * n_cols), n_rows * n_cols)
        ]
        cells = _maybe_replace(rng, cells, cells[:3], cells * 5, share=0.3)
        first_move_no, stride = _maybe_replace(
            rng, (1, 1), (-3, 1), (65_530, 1), (70_000, 1), (1, 30_000), share=0.3
        )
        for turn, cell in enumerate(cells):
            cell = _maybe_replace(
                rng,
                cell,
                cells[0],
                (None, 0),
                (0, n_cols),
                (-1, 0),
                (2**31 - 1, 0),
                share=0.02,
            )
            scores = _maybe_corrupt(
                rng, [rng.randrange(-4, 4) / 4 for _ in range(n_rows * n_cols)]
            )
            value = (
                _maybe_replace(rng, 0.25, *NON_FINITE_VALUES)
                if settings[1] == "dueling"
                else None
            )
            player = _maybe_replace(rng, 1 - 2 * (turn % 2), 1, -1)
            rows.append(
                (
                    game_id,
                    first_move_no + turn * stride,
                    *settings,
                    *shapes[run_id],
                    player,
                    *cell,
                    value,
                    scores,
                )
            )
    return _with_duplicates(rng, rows)


def _search_rollouts(rng: random.Random) -> list[tuple]:
    rows = [(-99, -1, "111", None, 1, START_TIME), (-98, -2, "111", [], 1, START_TIME)]
    for rollout_id in _random_ids(rng, 500):
        cells = _maybe_replace(
            rng, rng.choices((0, 1, 2, 11, 12), k=rng.randrange(5)), None, [1, None]
        )
        search_id = _maybe_replace(rng, 7, *range(40), share=0.6)
        rows.append(
            (
                rollout_id,
                search_id,
                "111",
                cells,
                rng.choice((1, 0, -1, 1, -1, None)),
                _random_timestamp(rng),
            )
        )
    return _with_duplicates(rng, rows)


_TABLE_BUILDERS = {
    "feature_vectors": _feature_vectors,
    "embeddings": _embeddings,
    "lineitem": _lineitem,
    "perf_series": _perf_series,
    "loss_log": _loss_log,
    "image_files": _image_files,
    "landmark_lines": _landmark_lines,
    "landmark_preds": _landmark_preds,
    "plate_marks": _plate_marks,
    "plate_detections": _plate_detections,
    "card_draws": _card_draws,
    "agent_steps": _agent_steps,
    "board_moves": _board_moves,
    "search_rollouts": _search_rollouts,
}


def rows_to_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples in column order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def build_tables(seed: int = 0) -> dict[str, pa.Table]:
    tables = {}
    for name, builder in _TABLE_BUILDERS.items():
        rng = random.Random(f"{name}:{seed}")
        rows = builder(rng)
        tables[name] = rows_to_table(name, rng.sample(rows, len(rows)))
    return tables


def build_empty_tables() -> dict[str, pa.Table]:
    return {name: rows_to_table(name, []) for name in SCHEMAS}


def write(data_dir: Path, tables: dict[str, pa.Table], n_files: int = 3) -> str:
    """Write each table as a directory of Parquet files and return the data directory."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = math.ceil(table.num_rows / n_files)
        for part in range(n_files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)
