"""A small dataset in which most rows are edge cases.

All data, including the malformed text and corrupt images, is synthetic.
"""

import csv
import hashlib
import io
import math
import random
from datetime import datetime, timedelta

import numpy as np

from tests.support import generate_noise_png

NAN, INF = math.nan, math.inf
START_TIME = datetime(2018, 11, 4, 0, 30)

PHOTO_URLS = [f"https://photos.example/{number}.jpg" for number in range(40)]
PAGE_URLS = [f"https://fauna.example/{number}" for number in range(40)]
STATES = [
    "São Paulo",
    "São Paulo",
    "Minas Gerais",
    "Rio de Janeiro",
    "Bahia",
    "bahia",
    " Bahia\t",
    "",
    " ",
    None,
]
STATES += ["Sa\u0303o Paulo", "nan", "\U0001f33f", "\uff21"]
SCIENTIFIC_NAMES = [
    "Callithrix",
    "Callithrix",
    "Callithrix aurita",
    "Callithrix jacchus",
    "Callithrix kuhlii",
    "",
    None,
]
LABELS = ["H", "N-H"] * 8 + [
    "h",
    " h\u00a0",
    "H\n",
    "n-h",
    "non-hybrid",
    "Non hybrid",
    "nao_hibrido",
    "NÃO-HIBRIDO",
]
LABELS += [
    "HÍBRIDO",
    "hi\u0301brido",
    "hýbrido",
    "híb.",
    "MESTIÇO",
    "cruzado",
    "sem cruz",
    "a x b",
    "",
    " ",
    None,
]
MIXED_FORMAT_DATES = [
    "03/04/2020",
    "3/4/2021",
    "29/02/2020",
    "31/12/2016",
    "4/11/2018",
    "2019-1-5",
    "5-1-2019",
    "04/25/2020",
] * 2
MIXED_FORMAT_DATES += [
    "31/02/2020",
    "29/02/2021",
    " 03/04/2020",
    "03/04/2020\n",
    "2020-04-03 10:00",
    "2020-04-03T10:00",
]
MIXED_FORMAT_DATES += [
    "3/4/20",
    "003/4/2020",
    "01/01/0000",
    "\u0663/\u0664/\u0662\u0660\u0662\u0660",
    "sem data",
    "",
    None,
]
ISO_DATES = ["2018-11-04", "2020-02-29", "2020-03-01", "2024-12-31", "2011-01-01"] * 3
ISO_DATES += [
    "2021-02-29",
    "2020-3-1",
    "2020-03",
    " 2020-03-01",
    "2020-03-01\n",
    "2020-03-01 10:00",
    "",
    None,
]
NUMERIC_STRINGS = [
    "-23.5",
    "-46.25",
    "12",
    "-7.125",
    "+5.",
    ".5",
    "-2.3E+1",
    " -20.5\t",
    "90",
    "-90.0",
] * 3
NUMERIC_STRINGS += [
    "90.01",
    "180",
    "-181",
    "-23,5",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    "1_0",
    "1.2.3",
    ".",
    "",
    None,
]
COORDINATES = [-23.0, -22.75, -45.0, -47.0, -13.5, 90.0, 0.0] * 2 + [
    -180.0,
    181.0,
    NAN,
    INF,
    None,
]
CLASS_FOLDERS = ["hibrido", "nao_hibrido"] * 5 + ["Hibrido", "dúvida", 'a"b', "007"]


def name_of(*parts: str) -> str:
    """Return a photo filename derived from the SHA-1 hash of the given parts."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16] + ".jpg"


def _generate_rows(choice, n_rows: int, **column_values) -> list[dict]:
    return [
        {name: choice(values) for name, values in column_values.items()}
        for _ in range(n_rows)
    ]


def _add_row_numbers(
    rows: list[dict], column: str, partition_by: str | None = None
) -> list[dict]:
    counts = {}
    for row in rows:
        row[column] = counts[row.get(partition_by)] = (
            counts.get(row.get(partition_by), 0) + 1
        )
    return rows


def _add_url_edge_cases(urls: list[str]) -> list[str | None]:
    return [
        *urls,
        *[urls[0]] * 20,
        f" {urls[1]}\n",
        f"{urls[2]}\u2003",
        urls[3].upper(),
        "",
        " ",
        None,
    ]


def _generate_image_payloads() -> list[bytes]:
    sizes = [(8, 8), (9, 12), (12, 9), (10, 45), (18, 19), (4, 6), (8, 7), (1, 1)]
    images = [generate_noise_png(*size, seed) for seed, size in enumerate(sizes)]
    return [*images, *images[:5], b"", b"<html></html>", images[1][:80], images[1][:20]]


def _generate_image_files(choice) -> list[dict]:
    names = [name_of(url) for url in PHOTO_URLS] + [
        "a.PNG",
        "a.b.Tiff",
        ".jpg",
        "notes.txt",
        "x.jpg\n",
        "nojpg",
    ]
    paths = {
        "data/raw/only_notes/a.txt",
        "data/train/only_notes/a.jpg",
        "data/val/old/a.jpg",
        "data/train/a.jpg",
    }
    paths |= {
        "data/rawer/hibrido/a.jpg",
        "other/train/hibrido/a.jpg",
        "data/train/Aardvark/readme",
    }
    for _ in range(260):
        folders = [
            "data",
            choice(["raw", "train", "val"]),
            choice(CLASS_FOLDERS),
            *choice([[], [], [], ["x y", "z"]]),
        ]
        paths.add("/".join([*folders, choice(names)]))
    paths |= {
        f"data/raw_sources/aurita/hibrido/{name_of(url, 'aurita', 'hibrido')}"
        for url in PHOTO_URLS[::3]
    }
    payloads = _generate_image_payloads()
    contents = {path: choice(payloads) for path in sorted(paths)}
    return [
        dict(
            path=path, modified_at=START_TIME, size_bytes=len(payload), content=payload
        )
        for path, payload in contents.items()
    ]


def _generate_csv_text(
    choice,
    source_type: str,
    header: list[str],
    column_values: dict[str, list],
    delimiter: str,
) -> str:
    buffer = io.StringIO()
    quoting = choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter=delimiter,
        lineterminator=choice(["\n", "\r\n"]),
        quoting=quoting,
    )
    buffer.write(choice(["", "", "\ufeff", "\ufeff\r\n", "\n\n"]))
    writer.writerow(
        header
        if source_type == "exports"
        else [choice([name, name, f" {name.upper()} "]) for name in header]
    )
    edge_cases = [
        "NA",
        "None",
        " NA",
        'say "hi"',
        "a,b;c\td",
        "two\r\nlines\n\n",
        "back\\",
        '"',
        "x" * 40_000 + '",',
    ]
    for _ in range(choice([0, 1, 6, 12, 25])):
        record = [
            choice(choice([column_values.get(name, edge_cases)] * 6 + [edge_cases]))
            or ""
            for name in header
        ]
        writer.writerow(
            choice([record] * 8 + [record[:-1], record[:1], [*record, ""], []])
        )
    buffer.write(
        choice(
            ["", "", f'5 inch" nail{delimiter}"ab"c', f'"never closed{delimiter}x\n']
        )
    )
    return buffer.getvalue()


def _generate_csv_files(choice) -> list[dict]:
    timestamps = [
        f"{START_TIME + timedelta(days=days)} UTC" for days in range(4)
    ] * 3 + ["2020-02-30 00:00:00 UTC", "####"]
    column_values = dict(
        observed_on=MIXED_FORMAT_DATES + ISO_DATES,
        latitude=NUMERIC_STRINGS,
        longitude=NUMERIC_STRINGS,
        place_state_name=STATES,
        tipo=LABELS,
    )
    column_values |= dict(
        url=_add_url_edge_cases(PHOTO_URLS),
        image_url=PHOTO_URLS,
        classe=LABELS,
        scientific_name=SCIENTIFIC_NAMES,
        updated_at=timestamps,
    )
    column_values |= dict(
        id=[str(n) for n in range(25, 55)] + ["1.5", "1e3", "9" * 20],
        captive_cultivated=["true", "1"],
    )
    column_values |= dict(
        path_source=["a/b.jpg", "c.jpg", " ", "d/"],
        positional_accuracy=["12", "~3", "9" * 11],
    )
    sheet_columns = [
        "observed_on",
        "latitude",
        "longitude",
        "place_state_name",
        "url",
        "image_url",
        "tipo",
    ]
    export_columns = [
        "id",
        "updated_at",
        "latitude",
        "longitude",
        "scientific_name",
        "description",
        "observed_on",
    ]
    headers = {
        "exports": [
            export_columns,
            [*export_columns[::-1], "captive_cultivated", "positional_accuracy"],
            export_columns[:2],
            export_columns[1:],
        ],
        "sheets": [
            sheet_columns,
            ["place_county_name", "notes", *sheet_columns[::-1], "tipo"],
            sheet_columns[1:-1],
        ],
        "lists": [
            ["url", "classe"],
            ["image_url", "tipo"],
            ["url", "classe", "notes"],
            ["url"],
        ],
        "ledgers": [
            ["url", "path_source"],
            ["path_consolidated", "path_source", "url"],
            ["url", "source"],
        ],
    }
    headers["ledgers"].append(["url", "path_consolidated"])
    files = []
    for source_type, layouts in headers.items():
        delimiters = ",;\t" if source_type in ("sheets", "ledgers") else ","
        texts = [
            _generate_csv_text(
                choice, source_type, layout, column_values, choice(delimiters)
            )
            for layout in layouts * 4
        ]
        for index, text in enumerate([*texts, "", "\ufeff", "\r\n"]):
            files.append(
                dict(
                    path=f"{source_type}/{index}.csv",
                    modified_at=START_TIME,
                    content=text,
                )
            )
    return files


def _generate_released_models() -> list[dict]:
    shapes = dict(stem_weight=(16, 48), stem_bias=16, head_weight=(2, 16), head_bias=2)
    sample_normal = np.random.default_rng(0).normal
    return [
        dict(
            model_name=name,
            class_names=classes,
            **{
                tensor: sample_normal(0, 0.3, shape).tolist()
                for tensor, shape in shapes.items()
            },
        )
        for name, classes in [
            ("patch_best", ["hibrido", "nao_hibrido"]),
            ("patch_bare", None),
        ]
    ]


def _generate_run_tables(choice, timestamps: list[datetime]) -> dict[str, list[dict]]:
    two_classes = ["hibrido", "nao_hibrido"]
    three_classes = ["a", None, "hibrido"]
    runs = _generate_rows(
        choice,
        16,
        started_at=timestamps,
        model=["tiny"],
        data_dir=["data/set", "set/", "/"],
        class_names=[two_classes] * 5 + [three_classes] * 3 + [["a"], [], None],
        pos_class=["hibrido", "hibrido", "Hibrido", None],
        batch_size=[4, 33, None],
        mixup=[0.2, None],
        cv_splits=[2, 2, 2, 3, 1, None],
        cv_fold=[0, 0, 1, 1, 2, -1, None],
        fusion_glob=["*.csv", "", None],
    )
    logits = [
        [a, b] for a in (-800.0, 0.0, 0.25, 1.5) for b in (-1.0, 0.0, 0.25, 800.0)
    ] * 2
    logits += [[0.0, 0.0, 0.0], [2.0, 1.0, 0.5], [0.5, 3.0, 3.0], [-1.0, 0.25, 4.0]] * 5
    logits += [None, [], [1.0], [NAN, 0.0], [0.0, INF], [-INF, 0.0], [None, 1.0]]
    run_ids = [*range(18), *[1] * 8]
    variants = ["base", "ema"]
    basenames = [*map(name_of, PHOTO_URLS), "other.jpg", None]
    outputs = dict(
        epoch=[1, 2],
        model_variant=variants,
        sample_no=range(-3, 40),
        basename=basenames,
        logits=logits,
    )
    raw_values = [
        "0.5",
        "0.5",
        " 0.75 ",
        "7.5e-1",
        "0.25",
        "-1",
        "-3",
        "nan",
        "Infinity",
        "1e999",
        "0,9",
        "[1]",
        None,
    ]
    metrics = dict(
        step=range(1, 5),
        metric=["bal_acc_ema"] * 3 + ["lr"],
        raw_value=raw_values,
        logged_at=timestamps,
    )
    weights = [[0.5, -1.0], [0.1, 2.0], [3e38, -3e38]] * 3 + [
        [1.0],
        [],
        None,
        [NAN, 1.0],
        [None, 1.0],
        [-INF, 1.0],
    ]
    tensors = [
        dict(
            run_id=run_id,
            epoch=1,
            model_variant=variant,
            tensor=tensor,
            weights=choice(weights),
        )
        for run_id in range(12)
        for variant in choice([variants] * 3 + [["ema"], [*variants, "EMA"]])
        for tensor in "abc"
    ]
    return dict(
        training_runs=_add_row_numbers(runs, "run_id"),
        val_logits=_generate_rows(
            choice, 2000, run_id=run_ids, y=[0, 1] * 5 + [2, 2, -1, 7, None], **outputs
        ),
        metric_log=_generate_rows(choice, 160, run_id=run_ids, **metrics),
        checkpoint_tensors=tensors,
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables, sampling from small pools of typical and edge-case values to force duplicate keys and ties."""
    choice = random.Random(seed).choice
    timestamps = [START_TIME + timedelta(days=days) for days in range(3)]
    taxon_fields = dict(
        scientific_name=SCIENTIFIC_NAMES,
        species_guess=["mico", "Mico", "", None],
        common_name=["mico", None],
    )
    location_fields = dict(
        latitude=COORDINATES, longitude=COORDINATES, place_state_name=STATES
    )
    metadata_fields = dict(
        id=range(40),
        url=PAGE_URLS[:30],
        user_id=range(25),
        updated_at=timestamps,
        created_at=timestamps,
    )
    observations = _generate_rows(
        choice,
        150,
        observed_on=ISO_DATES,
        image_url=[*PHOTO_URLS, None],
        **metadata_fields,
        **location_fields,
        **taxon_fields,
    )
    sheet_location_fields = dict(
        latitude=NUMERIC_STRINGS,
        longitude=NUMERIC_STRINGS,
        place_state_name=STATES,
        place_county_name=STATES,
    )
    sheet_files = ["a.csv"] * 3 + ["B/cópia 1.csv", "007"]
    sheet_photo_fields = dict(
        url=_add_url_edge_cases(PAGE_URLS + PHOTO_URLS[:5]),
        image_url=_add_url_edge_cases(PHOTO_URLS),
        tipo=LABELS,
    )
    sheet_rows = _generate_rows(
        choice,
        400,
        sheet_file=sheet_files,
        observed_on=MIXED_FORMAT_DATES,
        **sheet_location_fields,
        **sheet_photo_fields,
    )
    list_files = [
        "1/raw_aurita.csv",
        "2/raw_aurita.csv",
        "raw_ Sul raw_(cópia).v2.csv",
        "no_extension",
        "é.csv",
    ]
    header_rows = [
        dict(list_file=name, url=" URL", label=choice(["Classe", "tipo"]))
        for name in list_files * 2
    ]
    list_rows = _generate_rows(
        choice,
        500,
        list_file=list_files,
        url=_add_url_edge_cases(PHOTO_URLS),
        label=LABELS,
    )
    source_paths = [
        f"data/{folder}/{name_of(url)}" for url in PHOTO_URLS for folder in "ab"
    ] + ["x.jpg", "d/", " ", None] * 4
    source_fields = dict(
        source=["aurita"] * 4 + [" aurita", "\t", None],
        binary_label=[*CLASS_FOLDERS, " ", None],
    )
    ledger_rows = _generate_rows(
        choice,
        150,
        url=_add_url_edge_cases(PHOTO_URLS[:25]),
        original_label=LABELS,
        path_source=source_paths,
        **source_fields,
    )
    response_fields = dict(
        http_status=[200] * 4 + [404, None], body=[*_generate_image_payloads(), None]
    )
    attempts = _generate_rows(
        choice,
        110,
        url=_add_url_edge_cases(PHOTO_URLS)[:-1],
        attempt_no=range(1, 5),
        fetched_at=timestamps,
        **response_fields,
    )
    return dict(
        observations=observations + observations[:30],
        label_sheets=_add_row_numbers(
            [*sheet_rows, dict(sheet_file="nothing_usable.csv")],
            "line_no",
            "sheet_file",
        ),
        url_lists=_add_row_numbers(header_rows + list_rows, "line_no", "list_file"),
        csv_files=_generate_csv_files(choice),
        download_ledger=_add_row_numbers(ledger_rows, "entry_no"),
        fetch_attempts=_add_row_numbers(attempts, "attempt_id") + attempts[:20],
        image_files=_generate_image_files(choice),
        released_models=_generate_released_models(),
        **_generate_run_tables(choice, timestamps),
    )
