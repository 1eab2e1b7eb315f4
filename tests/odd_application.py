"""Generate the application's tables from randomly sampled edge-case values.

All data is synthetic, including the passwords and the malformed strings.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from coldshelf.jobs.application import SCHEMAS
from tests.support import write_table

IDS = [
    "1",
    "10",
    "11",
    "001",
    "a",
    "A",
    "o'1",
    "é",
    "a b",
    "k=v",
    "5%",
    "None",
    "x/y",
    "ｚ",
    "😀",
]
IDS += ["", " 1", "_u", *map(str, range(20, 45))]
TEXTS = [None, "", " ", "NULL", "\\N", "it's", 'say "x"', "a,b;", "a\\"]
TEXTS += ["a\nb", "a\r\nb", "\r", "日本"]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30),
    datetime(2024, 6, 30, 0, 0, 0, 1),
    datetime(2024, 11, 3, 1, 30, 0, 250000),
    datetime(2024, 12, 1, 1),
]
TIMESTAMP_STRINGS = [
    "2023-01-01",
    "2024-06-30 00:00:00.000001",
    "2024-06-30 00:00:00",
    "None",
    "",
]
TIMESTAMP_STRINGS += [
    "2023-02-30",
    " 2023-05-01",
    "2023-05-01T10:00:00",
    "2023-05-01 10:00:00.5",
]
TIMESTAMP_STRINGS += [
    "2023-05-01\n",
    "2023-05-01 24:00:00",
    "2023-5-1",
    "2024-03-10 02:30:00",
]
BACKUPS = ["bk-2024-03", "bk-2024-09", "bk-2024-10", "bk-2024-12"]
AUDIENCES = ["aud_1", "Aud_1", "aud 2", "aud.3", "empty", "unlisted", "orgs"]
SIZES = [
    0,
    1,
    1023,
    1024,
    1152,
    1408,
    10239,
    10240,
    10485247,
    10485248,
    1048575,
    2**40 + 2**37,
]

OPTIONS = [
    None,
    "",
    "[1]",
    "{}",
    '{"cut": ',
    '{"a": NaN}',
    '{"a": 1} x',
    '{"a": {"x": 1}, "a": 2, "e": {}, "l": [[1], {"z": 2}], "n": null}',
    '{"a.b": "long", "a": {"b": "short", "c.d": 1, "c": {"d": 2}}}',
    ' { "\\u00e9\\n" : "\\"q\\"", "": {"": true}, "big": 1e3, "t": "1"} ',
    '{"d": ' * 40 + "false" + "}" * 40,
]

_STEPS = "[{name: b, type: table}, {name: a, type: partial}, {type: partial, name: a}]"
_CHAPTERS = (
    f"chapters:\n  z: {{db: one, queries: {_STEPS}}}\n  y: {{db: two, queries: []}}\n"
)
MANIFESTS = [
    f"apiVersion: v1\n{_CHAPTERS}hook: [{{name: h, type: partial}}, {{name: g, type: partial}}]",
    f"apiVersion: 'v2'  # current\n{_CHAPTERS}hook: [{{name: h, type: partial}}]",
    f"apiVersion: v2\n{_CHAPTERS}hook:",
    f"apiVersion: v2\n{_CHAPTERS}hook: [{{name: h, type: table}}]",
    f"apiVersion: v2\n{_CHAPTERS}hook: none",
    f"apiVersion: V2\n{_CHAPTERS}",
    f"apiVersion:\n{_CHAPTERS}",
    f"apiVersion: [v2]\n{_CHAPTERS}",
    _CHAPTERS,
    "apiVersion: v2\nchapters: {}",
    "apiVersion: v2\nchapters: {z: {queries: []}}",
    "apiVersion: v2\nchapters: {z: {db: d, queries: [a]}}",
    "apiVersion: v2\nchapters: [",
    "- a list",
    "",
]
BOOK_PATHS = [
    "chapters/z/index.sql",
    "chapters/z/b/select.sql",
    "top.sql",
    "hook/h/size.sql",
]
BOOK_PATHS += [
    f"chapters/z/a/{name}" for name in ("size.sql", "delete.sql", "B.dump", "_x.sql")
]
BOOK_PATHS += [
    "chapters/z/a/Backup.sql",
    "chapters/webhooks/a.sql",
    "_old/a.sql",
    "a/hook.sql",
]
YAML_SETTINGS = [
    "on: yes\n1: 0x10\nday: 2024-01-31\nq: '1'\nnested: {a.b: 1, a: {b: 2}}\nl: [1, 2]\nnothing:",
    "base: &base {x: 1.5, y: ~}\ncopy: {<<: *base, x: 1_000}\nx: 1\nx: ' two '",
    "loop: &loop {again: *loop}",
    "broken: [",
    "just text",
]
ENV_LINES = [
    "APP__A__B = 1",
    "APP__A__B=last=one",
    " APP_x___y__=\t'q' ",
    "APP=",
    "app__a=1",
    "",
]
ENV_LINES += ["# APP__C=1", " # APP__D=1", "  ", "no sign", "=APP"]

_INSERT = 'INSERT INTO "app_logs" (log_id, logged_at, level, message) VALUES '
SCRIPT_LINES = [
    f"{_INSERT}('1', '2024-03-10 02:30:00', 'INFO', 'it''s, NULL');",
    f"{_INSERT}('007', NULL, NULL, '');\t\r",
    f"{_INSERT}('2', NULL, 'NULL', 'a\\'); -- checked",
    f"{_INSERT}('3', NULL, '', 'first line",
    f"{_INSERT}('-4', NULL, NULL, NULL);",
    f"{_INSERT}('5', '2023-02-30 00:00:00', NULL, NULL);",
    f"{_INSERT}(NULL, NULL, NULL, NULL);",
    f"{_INSERT}('6', NULL, NULL, 'it's');",
    *[
        "second line');",
        "",
        "-- note",
        "-- ends;",
        "drop Database x;",
        "\\CONNECT x",
        " ",
        ";",
    ],
]

DUMP_LINES = [
    "SET client_encoding = 'UTF8';",
    "COPY public.old_logs (log_id, logged_at, level, message) FROM stdin;",
    *["1\t2024-03-10 02:30:00\t\ta\\tb;", "1\t\\N\t\t", "\\N\t\\N\t\t", "2\tshort"],
    *["3\t\\N\t-- x\t\\N", "\\."],
]

SETTING_KEYS = [
    "Postgres",
    "Postgres.Host",
    "Postgres..",
    "PostgresReplica.Url",
    "postgres.host",
]
SETTING_KEYS += [
    "Aws.Bucket",
    "Aws.SecretKey",
    "Api.TOKEN",
    "a",
    "b",
    "c",
    "d",
    "",
    ".x.y",
]
SETTING_VALUES = [
    None,
    "",
    " ON\n",
    "off",
    "+7",
    "1.0",
    ".5",
    "5.",
    "1e999",
    "1,5",
    "5d",
    "٣",
]
SETTING_VALUES += [
    "9223372036854775808",
    "QQ==",
    "QUI=",
    "QQ=",
    "Q===",
    "QQ==\n",
    "é" * 80,
]
SETTING_VALUES += [
    "my-bucket",
    "my-bucket\n",
    "999.0.2.1000",
    "192.0.2",
    "ab",
    "x://u:@h",
]
SETTING_VALUES += [
    "db://u:p@ss@H:5432/d?a=b:c@d",
    "http://h:80/a:b@c",
    "//u:p@h",
    "x://u@h:1",
]
SETTING_VALUES += [' ["mail", null, 1]', "[]", '["cut']
TEMPLATES = [
    "{a}",
    "{b}/{b}",
    "{c}{d}",
    "{{d}}",
    "{gone}",
    "{a.b} {} {",
    "{",
    "d}",
    "x",
    None,
]


def write_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    campaigns = _generate_campaigns(rng)
    catalog = _catalog(rng)
    tables = {
        "orgs": _generate_orgs(rng),
        "accounts": _generate_accounts(rng),
        "campaigns": campaigns[:70],
        "app_logs": _generate_logs(rng),
        "audience_rows": _generate_audience_rows(rng),
        "db_tables": _generate_db_tables(rng),
        "archive_catalog": catalog,
        "archived_campaigns": _generate_archived_rows(rng, campaigns),
        "store_objects": _generate_objects(rng),
        "book_files": _generate_book_files(rng),
        "script_lines": _generate_script_lines(rng),
        "config_entries": _generate_settings(rng),
        "live_book_files": [],
        "dump_lines": [("d.sql", *line) for line in enumerate(DUMP_LINES, 1)],
    }
    for name, rows in tables.items():
        write_table(folder, name, SCHEMAS[name], rng.sample(rows, len(rows)))
    _write_sales(folder, rng)


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _sample_values(rng: Random, *pools: list) -> tuple:
    return tuple(map(rng.choice, pools))


def _generate_orgs(rng: Random) -> list[tuple]:
    chain_edges = [(org_id, org_id + 1) for org_id in range(1, 20)]
    extra_edges = [(20, 17), (21, 21), (22, 99), (23, None), (24, 23)]
    return [
        (*edge, *_sample_values(rng, TEXTS, TEXTS, [None, *TIMESTAMPS]))
        for edge in chain_edges + extra_edges
    ]


def _generate_accounts(rng: Random) -> list[tuple]:
    pools = (
        [None, 1, 5, 18, 21, 22, 24, 99],
        TEXTS,
        TEXTS,
        ["closed"] * 6
        + ["Closed", "closed ", None, "active", "erase", "reopened", "reopened"],
        ["north", "north", "North", None],
        [None, 1, 2, 2, 20],
        [None, "src=friend's link", "src=friend's link", "src=friend"],
        [None, True, False],
        [None, *TIMESTAMPS],
    )
    return [(id_, *_sample_values(rng, *pools)) for id_ in IDS]


def _generate_campaigns(rng: Random) -> list[tuple]:
    def generate_campaign(campaign_id: int) -> tuple:
        return campaign_id, *_sample_values(
            rng,
            [None, "unknown", "1", "1", "1", *IDS],
            [None] * 60 + ["unknown", "1", *IDS],
            [
                None,
                campaign_id,
                campaign_id - 1,
                campaign_id - 1,
                campaign_id - 1,
                campaign_id + 2,
                999,
            ],
            TEXTS,
            [None, "done", "done", "failed", "Failed"],
            [None, Decimal("-0.01"), Decimal("9999999999.99")],
            [None, date(2024, 2, 29)],
            TIMESTAMPS,
            [None, *TIMESTAMPS],
            [None, [], [None], ["a", None, ""], ["é", "b"]],
            [None, (None, None), (3, 0.5)],
            OPTIONS,
            [None, b"", b"\x00\xff"],
            [None, *AUDIENCES],
        )

    return [generate_campaign(campaign_id) for campaign_id in range(100)]


def _generate_logs(rng: Random) -> list[tuple]:
    timestamps = [
        None,
        *TIMESTAMPS,
        *(TIMESTAMPS[2] + timedelta(days=days) for days in range(-70, 300, 37)),
    ]
    pools = (
        [None, 999, 1, 1, *range(70)],
        timestamps,
        TIMESTAMPS,
        TEXTS,
        TEXTS,
        [None, -1, 5],
        TEXTS,
    )
    return _add_duplicates(
        rng, [(log_id, *_sample_values(rng, *pools)) for log_id in range(400)]
    )


def _generate_audience_rows(rng: Random) -> list[tuple]:
    names = [name for name in AUDIENCES if name != "empty"] + ["unnamed"]
    pools = (names, [None, 1, 2], TEXTS, [None, 0.5], [None, *TIMESTAMPS])
    return _add_duplicates(rng, [_sample_values(rng, *pools) for _ in range(40)])


def _generate_db_tables(rng: Random) -> list[tuple]:
    names = [name for name in AUDIENCES if name != "unlisted"] + [
        f"t{n}" for n in range(12)
    ]
    schemas = [
        ("appdb", "public"),
        ("appdb", "Public"),
        ("AppDB", "public"),
        ("model", "s"),
    ]
    rows = [("appdb", False, "old", "unlisted", 5, None)]
    for database, schema in schemas:
        for index, name in enumerate(names):
            targets = [None, "unknown", name, *names[: index + 2], names[index - 1]]
            referenced_tables = rng.choice([None, [], *[rng.choices(targets, k=2)] * 4])
            size = rng.choice([None, *SIZES])
            rows.append(
                (database, database == "model", schema, name, size, referenced_tables)
            )
    return rows


def _catalog(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(260):
        id_, chapter, backup = _sample_values(
            rng, IDS, ["accounts"] * 4 + ["orgs"], BACKUPS
        )
        prefix = f"{backup}/chapters/{chapter}/{id_}" + rng.choice(
            [""] * 12 + ["/deep"]
        )
        timestamp, market, tier = _sample_values(
            rng, TIMESTAMP_STRINGS, [None, "north", "north"], [None, "2", "20"]
        )
        rows.append((id_, prefix, timestamp, chapter, market, tier, backup))
    return _add_duplicates(rng, rows)


def _generate_archived_rows(rng: Random, campaigns: list[tuple]) -> list[tuple]:
    rows = []
    for backup in BACKUPS:
        for campaign in rng.sample(campaigns, 90):
            for owner in sorted({campaign[1], campaign[2]} - {None}):
                archived_row = list(campaign)
                mutated_index = rng.randrange(3, 60)
                if mutated_index < len(archived_row):
                    archived_row[mutated_index] = rng.choice(campaigns)[mutated_index]
                rows.append((backup, owner, *archived_row))
    return rows


def _generate_objects(rng: Random) -> list[tuple]:
    files = ["campaigns.dump"] * 4 + [
        "app_logs.dump",
        "accounts.dump",
        "orgs.dump",
        "a.b.dump",
    ]
    files += [
        ".dump",
        "_x.dump",
        "x.DUMP",
        "deep/orgs.dump",
        "",
        "size.sql",
        "orgs.dump.tmp",
    ]
    pools = (BACKUPS, ["chapters"], ["accounts"] * 5 + ["orgs"], IDS, files)
    keys = {"/".join(_sample_values(rng, *pools)) for _ in range(900)}
    keys |= {f"{backup}/index.db" for backup in BACKUPS[1:]}
    keys |= {
        "old-1/appendix.yaml",
        "old-1/x/index.db",
        "old-1/hook/c/s/s.dump",
        "loose.dump",
    }
    keys |= {
        "old-1/chapters/c/s/backup.sql",
        "/rooted",
        "a//b/",
        "bk-2024-12/chapters/accounts/1",
    }
    return [
        (key, *_sample_values(rng, SIZES, TIMESTAMPS, [None, "e1", "e2", "E1"]))
        for key in sorted(keys)
    ]


def _generate_book_files(rng: Random) -> list[tuple]:
    rows = [("no manifest", "my_appendix.yaml", MANIFESTS[0])]
    for index, manifest in enumerate(MANIFESTS):
        env = "".join(
            line + rng.choice(["\n", "\r\n", "\r"]) for line in rng.sample(ENV_LINES, 7)
        )
        files = dict.fromkeys(rng.sample(BOOK_PATHS, 8), "")
        files |= {
            "appendix/appendix.yaml": manifest,
            "drafts/appendix.yaml": MANIFESTS[0],
        }
        files |= {
            ".env": env,
            "localConfig.yaml": YAML_SETTINGS[index % len(YAML_SETTINGS)],
        }
        if index >= len(YAML_SETTINGS):
            files["localConfig.json"] = OPTIONS[index - len(YAML_SETTINGS) + 1]
        rows += [(f"book {index}", path, content) for path, content in files.items()]
    return rows


def _generate_script_lines(rng: Random) -> list[tuple]:
    line_numbers_by_file = {
        "whole.sql": range(1, 200),
        "gaps.sql": [*range(1, 20), *range(21, 200_000, 1500)],
        "headless.sql": range(2, 20),
    }
    return [
        (file, line_no, rng.choice(SCRIPT_LINES))
        for file, line_numbers in line_numbers_by_file.items()
        for line_no in line_numbers
    ]


def _generate_settings(rng: Random) -> list[tuple]:
    rows = [
        (f"site {site}", f"layer {priority}", priority, key, rng.choice(pool))
        for site in range(25)
        for priority in range(4)
        for key in rng.sample(SETTING_KEYS, 6)
        for pool in [TEMPLATES if len(key) == 1 else SETTING_VALUES]
    ]
    return _add_duplicates(rng, rows)


def _write_sales(folder: Path, rng: Random) -> None:
    segments = ["BUILDING", "BUILDING", "building", None]
    customer_keys = [None, 99, *range(8)]
    tables = {
        "nation": ("n_nationkey int, n_name string", [(0, "a"), (1, "b")]),
        "customer": (
            "c_custkey bigint, c_nationkey int, c_mktsegment string",
            [
                (key, *_sample_values(rng, [None, 0, 1, 9], segments))
                for key in range(12)
            ],
        ),
        "orders": (
            "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
            [
                (key, *_sample_values(rng, customer_keys, [None, *TIMESTAMPS]))
                for key in range(15)
            ],
        ),
        "lineitem": (
            "l_orderkey bigint, l_linenumber int",
            [_sample_values(rng, range(18), [None, 1]) for _ in range(60)],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(folder, name, schema, rows)
