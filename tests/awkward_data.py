"""Generate small random input tables from edge-case values. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime, timedelta, timezone
from itertools import cycle
from random import Random

NAN, INF = float("nan"), float("inf")
DW, EX = "http://example.org/dw_ontology#", "http://example.org/ont#"

TEXTS = (
    None,
    "",
    " ",
    "???",
    "!",
    "a",
    "A",
    " a ",
    "a|b",
    "a/b",
    "a,b",
    "a+b",
    "100%",
    "%20",
    "#x",
    "null",
    '"',
    '""',
    "São X/1~*",
    "Sa\N{COMBINING TILDE}o",
    "観測",
    "\N{GRINNING FACE}",
    "no\N{NO-BREAK SPACE}break",
    "tab\t",
    "x" * 1500,
    'say "hi"',
    "back\\slash\\",
    "\\n",
    "\\u005C",
    "two\nlines",
    "cr\rlf\r\n",
    "\r",
    "<a> {b} ;",
    "end .",
    "\x00\x01\x7f\x85",
    chr(0xE000),
    chr(0xFFFD),
    chr(0xFFFF),
    chr(0x1FFFE),
    chr(0xE0001),
    chr(0xFEFF) + "bom",
    "line" + chr(0x2028),
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "???",
    "2024-02-30 00:00:00+00:00",
    "2024-01-01 24:00:00+00:00",
    "2024-01-01 00:00:60+00:00",
    "2024-01-01 00:00:00",
    "2024-01-01T00:00:00Z",
    "2024-01-01 00:00:00+18:01",
    "2024-01-01 00:00:00+01:60",
    " 2024-01-01 00:00:00+00:00",
    "2024-01-01 00:00:00+00:00\n",
    "2024-01-01 00:00:00.+00:00",
    "2024-01-01 00:00:00.1234567890+00:00",
    "2024-1-1 00:00:00+00:00",
    "0000-01-01 00:00:00+00:00",
)
TIMESTAMPS = (
    "1969-12-31T23:59:59.999999",
    "2004-01-15T00:00:00",
    "2023-12-31T23:59:59.995",
    "2024-01-10T00:00:00",
    "2024-01-20T23:59:59.5",
    "2024-02-29T12:00:00.000001",
    "2024-03-10T02:30:00",
    "2024-11-03T05:30:00",
    "2024-11-03T06:30:00",
    "2024-12-31T23:50:00",
    "2025-01-10T00:00:00",
)
COORDINATES = (
    None,
    "???",
    "",
    "1,5",
    "1,50",
    "+1.5",
    "-0",
    "-0,0005",
    "612",
    "-23,55",
    "-6",
    "90",
    "-90",
    "180",
    "-179,99",
    "1.204,5",
    "12345678,9",
    " 1,5",
    "1,",
    "1e3",
    "NaN",
    "٣",
    "0,000000059604644775390625",
    "7425200000000000000000",
)
DAYS = (
    None,
    0,
    2024011,
    20240230,
    99999999,
    19600101,
    20000101,
    20240110,
    20240120,
    20240121,
    20241103,
    99991231,
)
NUMBERS = (
    None,
    "",
    " ",
    "???",
    "NaN",
    "12,5",
    " +07.50",
    "18",
    "-0.000",
    "0",
    "000",
    "100",
    "-0.010",
    "1e5",
    "1E-3",
    "5.",
    ".5",
    "+5",
    "9223372036854775807",
    "9223372036854775808",
    "0.12345678901234567890123456789012345678901230",
    "1d",
    "7\n",
)
STATIONS = (
    *[("N1", "AAA")] * 6,
    *[("N1", "BBB"), ("N2", "AAA"), ("N2", "CCC")] * 2,
    ("", ""),
    ("N1", None),
    (None, "AAA"),
)


def _format_random_timestamp(rng: Random, timestamp: datetime) -> str:
    offset = rng.choice((0, 0, -180, 330, 18 * 60, -30))
    text = (
        timestamp.replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(minutes=offset)))
        .isoformat(" ")
    )
    local_time, tz_suffix = text[:-6], text[-6:]
    if timestamp.microsecond:
        local_time = rng.choice(
            (local_time, local_time + "999", local_time.rstrip("0"))
        )
    return local_time + rng.choice((tz_suffix, tz_suffix.replace(":", "")))


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _generate_recordings(rng: Random) -> list[dict]:
    rows = []
    for record_id in [-(2**63), -3, *range(400), 2**40, 2**63 - 1]:
        delay = timedelta(seconds=rng.choice((0, 0, 0, 3, 4, 600, 601)))
        start = datetime.fromisoformat(rng.choice(TIMESTAMPS)) + delay
        end = start + timedelta(
            seconds=rng.choice((-5, 0, 0.999999, 1, 1, 1, 2, 600, 86400, 200000))
        )
        network, station = rng.choice((*STATIONS, ("N1", "aaa"), ("N9", "BBB")))
        rows.append(
            {
                "record_id": record_id,
                "harvest_id": rng.randrange(14),
                "filename": rng.choice((*TEXTS, *["busy"] * 20)),
                "network": network,
                "station": station,
                "channel": rng.choice(("HHZ", "HHZ", "EHZ", "", None)),
                "starttime": (
                    _format_random_timestamp(rng, start)
                    if rng.random() < 0.88
                    else rng.choice(INVALID_TIMESTAMPS)
                ),
                "endtime": (
                    _format_random_timestamp(rng, end)
                    if rng.random() < 0.88
                    else rng.choice(INVALID_TIMESTAMPS)
                ),
                "sampling_rate": rng.choice(
                    (100.0, 100.0, 99.999, 0.0, -1.0, None, NAN, INF)
                ),
                "delta": rng.choice((0.01, 0.01, 0.0005, 0.0, None, NAN)),
                "npts": rng.choice((101, 101, 60001, 0, -4, None, 2**27, 2**40)),
                "calib": rng.choice(
                    (
                        1.0,
                        0.0625,
                        1.65e-8,
                        2.0**-24,
                        2e23,
                        12345678.9,
                        -0.0,
                        None,
                        NAN,
                        -INF,
                    )
                ),
                "file_format": rng.choice(("MSEED", "mseed", "", None)),
                "title": rng.choice(TEXTS),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_sheet_row(rng: Random) -> dict:
    network, station = rng.choice(STATIONS)
    use_defaults = rng.random() < 0.5
    return {
        "estacao": station,
        "sigla_da_rede": network,
        "nome_da_rede": (
            "Rede" if use_defaults else rng.choice((None, "", "a|b", "x" * 3000))
        ),
        **{
            name: "-23,55" if use_defaults else rng.choice(COORDINATES)
            for name in ("lat", "lon", "alt")
        },
        "localidade": rng.choice(
            (
                *TEXTS,
                ",",
                "Centro,\tNatal\N{NO-BREAK SPACE}",
                "\nSítio , Natal, Sul\r\n",
                "Centro, Recife",
            )
        ),
        "estado": rng.choice(
            (
                None,
                None,
                "RN",
                "RN",
                "rn",
                "",
                "!",
                "São/X",
                chr(0xFFFD),
                "\N{GRINNING FACE}",
            )
        ),
        "sensor": rng.choice(("T40", "T40", "VB", "???", "", None)),
        "tipo_bb_sp": rng.choice(("BB", "BB", "SP", "bb", None)),
        "sn_sensor": rng.choice((*map(str, range(30)), "01", "???", "", None)),
        "das": rng.choice(TEXTS),
        "sn_das": rng.choice(("007", None)),
        "data_inicio_greg": 20240110 if use_defaults else rng.choice(DAYS),
        "data_fim_greg": rng.choice(DAYS),
        "ativa": rng.choice(("Sim", "Não", "Não", "sim", "Sim ", "???", None)),
    }


def _generate_revisions(rng: Random, registry: list[dict]) -> list[dict]:
    corrections = cycle(({}, {"alt": "7"}, {"das": "new"}))
    rows = [
        {
            **row,
            **correction,
            "revision_id": 100 + row["registry_id"],
            "change_kind": "upsert",
        }
        for row, correction in zip(registry[:20], corrections)
    ]
    for revision_id in range(40):
        kind = rng.choice(("upsert", "upsert", "delete", "Upsert"))
        values = {} if kind == "delete" else _generate_sheet_row(rng)
        rows.append(
            {
                "revision_id": revision_id,
                "registry_id": rng.randrange(30, 60),
                "change_kind": kind,
                **values,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_harvests(rng: Random) -> list[dict]:
    timestamps = (
        "2023-12-31T23:59:59.999999",
        "2024-01-01T00:00:00",
        "2024-12-31T23:59:59",
        "2025-01-01T00:00:00",
    )
    return [
        {
            "harvest_id": harvest_id,
            "collected_at": datetime.fromisoformat(timestamps[harvest_id % 4]).replace(
                tzinfo=UTC
            ),
            "tipo_licenca": rng.choice(("Aberta", "Restrita", "aberta", None)),
            "papel_requerido": rng.choice(
                ("leitor", "leitor", "leitor", "admin", "Leitor", None)
            ),
            "anonimizacao_necessaria": rng.choice(
                ("sim", " SIM ", "nao", "NÃO", "\tnao", "talvez", None)
            ),
        }
        for harvest_id in range(12)
    ]


def _generate_status_updates(rng: Random) -> list[dict]:
    dates = (
        *(f"2024-01-0{day}" for day in range(1, 8)),
        "2024-02-30",
        "2024-1-5",
        " 2024-01-01",
        None,
    )
    rows = [
        {
            "update_id": update_id,
            "filename": rng.choice((*TEXTS[::2], "never listed")),
            "status": rng.choice(
                (
                    "ativo",
                    "ativo",
                    "apagado",
                    "apagado",
                    " APAGADO ",
                    "Ativo",
                    "\tativo",
                    "gone",
                    None,
                )
            ),
            "update_date": rng.choice(dates),
        }
        for update_id in range(200)
    ]
    return _with_duplicates(rng, rows)


def _generate_metadata_file(rng: Random) -> str:
    values_by_column = {
        **dict.fromkeys(
            ("filename", " Title ", "title", "NETWORK", "station", "", "a,b"), TEXTS
        ),
        **dict.fromkeys(("npts", "calib", "delta"), NUMBERS),
        "sampling_rate": ("40", "0.5", "1e-3", ""),
        "record_length": ("512", "+4096", ""),
        "starttime": ("2024-01-01 00:00:00.5-0300", ""),
        "endtime": ("2024-01-01 00:00:00+00:00", "17"),
        "never_filled": ("",),
    }
    header = rng.sample(sorted(values_by_column), rng.randint(1, len(values_by_column)))
    line_ending = rng.choice(("\n", "\r\n"))
    lines = []
    for row_index in range(rng.choice((1, 6, 12))):
        record = (
            [rng.choice(values_by_column[name]) for name in header]
            if row_index
            else header
        )
        if row_index and rng.random() < 0.2:
            record = rng.choice((record[:-1], [*record, "extra"], [*record, ""]))
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        ).writerow(record)
        lines += [""] * rng.choice((0, 0, 0, 1)) + [
            buffer.getvalue().removesuffix("\r\n")
        ]
    return (
        rng.choice(("", chr(0xFEFF)))
        + line_ending.join(lines)
        + rng.choice(("", line_ending, line_ending * 2))
    )


def _generate_metadata_files(rng: Random) -> list[dict]:
    bodies = [
        "",
        "\n\r\n",
        chr(0xFEFF),
        *(_generate_metadata_file(rng) for _ in range(30)),
    ]
    return [
        {"file_path": f"list {i}+%.csv", "body": body} for i, body in enumerate(bodies)
    ]


def _generate_mapping_rules() -> list[dict]:
    columns = (
        "source_table",
        "subj_template",
        "pred",
        "obj_kind",
        "obj_template",
        "datatype",
        "lang",
    )
    columns += ("parent_table", "child_column", "parent_column")
    rules = (
        ("Weather_Sites", "ex:site/{SITE_NAME}", "rdf:type", "iri", "ex:Site"),
        ("weather_sites", EX + "site/{site_name}", "rdf:type", "iri", EX + "Site"),
        (
            "weather_sites",
            "{site_name}",
            "ex:shape",
            "literal",
            "POINT({LON} {lat}) ex:",
            "ex:wkt",
            "pt",
        ),
        ("weather_sites", "ex:all", "ex:note", "literal", ""),
        (
            "weather_sites",
            "ex:all",
            "ex:agency",
            "iri",
            "xsd:{agency}{agency}",
            "xsd:anyURI",
        ),
        ("weather_sites", "ex:all", "ex:height", "literal", "{elevation}"),
        (
            "recordings",
            "ex:file/{filename}",
            "ex:samples",
            "literal",
            "{npts}",
            "xsd:integer",
        ),
        ("recordings", "ex:file/{filename}", "ex:rate", "literal", "{sampling_rate}"),
        ("harvests", "ex:run/{harvest_id}", "ex:at", "literal", "{collected_at}"),
        ("status_updates", "ex:notice/{update_id}", "rdf:type", "iri", "ex:Notice"),
        (
            "licences",
            "ex:licence/{tipo}",
            "dc:text",
            "literal",
            "{descricao}",
            None,
            "pt",
        ),
    )
    join_rules = (
        (
            "recordings",
            "ex:file/{filename}",
            "ex:{estado}",
            "STATION_REGISTRY",
            "Station",
            "estacao",
        ),
        (
            "harvests",
            "ex:run/{harvest_id}",
            "ex:{registry_id}",
            "station_registry",
            "harvest_id",
            "sn_sensor",
        ),
        (
            "weather_sites",
            "ex:{site_name}",
            "ex:{site_name}",
            "weather_sites",
            "agency",
            "site_name",
        ),
        ("harvests", "ex:run/{harvest_id}", "ex:{tipo}", "licences", None, "tipo"),
        (
            "harvests",
            "ex:run/{harvest_id}",
            "ex:{tipo}",
            "terms",
            "tipo_licenca",
            "tipo",
        ),
    )
    for table, subj_template, obj_template, *join_spec in join_rules:
        rules += (
            (
                table,
                subj_template,
                "ex:link",
                "literal",
                obj_template,
                None,
                "pt",
                *join_spec,
            ),
        )
    return [
        {"rule_id": rule_id, **dict(zip(columns, rule))}
        for rule_id, rule in enumerate(rules)
    ]


def _generate_cube_triples(rng: Random) -> list[tuple]:
    def random_iri(kind: str, count: int) -> str:
        return f"http://archive.example/{kind}/{rng.randrange(count)}"

    dates = (
        "2024-01-15",
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-15Z",
        "0000-01-01",
    )
    statements = (
        [("rdf:type", EX + "Observation", "iri")],
        [
            (DW + "LevelStation", random_iri("station", 8), kind)
            for kind in ("iri", "iri", "iri", "literal") * 5
        ],
        [(DW + "date", text, "literal", "xsd:date") for text in dates],
        [
            (DW + "samplingRate", text, "literal", "xsd:decimal")
            for text in (*NUMBERS[1:], "9" * 400)
        ],
        [
            (DW + "numberOfPoints", text, "literal", "xsd:integer")
            for text in ("7", "+8", "-9", "1.0", "9" * 19)
        ],
    )
    triples = [
        (random_iri("observation", 40), *rng.choice(choices))
        for choices in statements * 40
    ]
    hierarchy = (
        ("station", "inLocal", "locality"),
        ("locality", "inCity", "city"),
        ("city", "inState", "state"),
    )
    return triples + [
        (random_iri(child, 7), DW + rollup, random_iri(parent, 7), "iri")
        for child, rollup, parent in hierarchy
        for _ in range(10)
    ]


def _generate_misc_triples(rng: Random) -> list[tuple]:
    resources = (
        *(f"http://archive.example/area/{i}" for i in range(12)),
        "a b<c>",
        'q"{}|^`\\\n',
        "xsd:x",
        "é",
        "",
    )
    blank_nodes = tuple(f"_:b{i}" for i in range(10))
    literals = (
        "2024-01-15T23:59:59",
        "2024-01-15T24:00:00",
        "2024-01-15T00:00:00.5Z",
        "2024-01-15T00:00:00-14:00",
    )
    literals += (
        "2024-01-15T00:00:00+14:01",
        "2024-02-30T00:00:00",
        "2024-01-15t00:00:00",
        "true",
        "True",
        "1",
    )
    triples = []
    for _ in range(14):
        subjects = rng.choices(resources + blank_nodes, k=4)
        triples += [
            (
                subjects[0],
                EX + "within",
                rng.choice((*resources, "_:b1", "http://nowhere.example/")),
                "iri",
            ),
            (
                subjects[1],
                EX + "note",
                rng.choice((*blank_nodes, resources[0])),
                "bnode",
            ),
            (
                subjects[2],
                "odd predicate",
                rng.choice(TEXTS[1:]),
                "literal",
                *rng.choice(((), (None, "pt"), ("xsd:string", "en"), ("a b",))),
            ),
            (
                subjects[3],
                EX + "written",
                rng.choice(literals),
                "literal",
                rng.choice(("xsd:dateTime", "xsd:boolean")),
            ),
        ]
    return triples


def _generate_graph_triples(rng: Random) -> list[dict]:
    shared_triples = _generate_cube_triples(rng) + _generate_misc_triples(rng)
    cycle_triples = [
        (f"urn:ring:{i}", EX + "within", f"urn:ring:{(i + 1) % 9}", "iri")
        for i in range(9)
    ]
    blank_node_chain = [
        (
            "_:c" + str(i) if i else "http://archive.example/long",
            EX + "note",
            f"_:c{i + 1}",
            "bnode",
        )
        for i in range(9)
    ]
    text_triples = [
        ("http://archive.example/long", EX + "remark", text, "literal")
        for text in TEXTS[1:]
    ]
    graphs = {
        "release_1": rng.sample(shared_triples, len(shared_triples) // 2)
        + _generate_misc_triples(rng),
        "release_2": shared_triples,
        "gazetteer": cycle_triples + _generate_misc_triples(rng),
        "anotações/1": blank_node_chain + text_triples + _generate_misc_triples(rng),
        "007": _generate_misc_triples(rng),
        "": _generate_misc_triples(rng),
    }
    columns = ("graph_name", "subj", "pred", "obj", "obj_kind", "datatype", "lang")
    return _with_duplicates(
        rng,
        [
            dict(zip(columns, (name, *triple)))
            for name, triples in graphs.items()
            for triple in triples
        ],
    )


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    sites = [
        {
            "site_name": name,
            "agency": rng.choice(TEXTS),
            **{
                column: rng.choice(NUMBERS) for column in ("weather_data", "lat", "lon")
            },
        }
        for name in TEXTS * 2
    ]
    recordings = _generate_recordings(rng)
    registry = [
        {"registry_id": -1},
        *({"registry_id": i, **_generate_sheet_row(rng)} for i in range(50)),
    ]
    return {
        "recordings": recordings,
        "station_registry": registry,
        "registry_revisions": _generate_revisions(rng, registry),
        "harvests": _generate_harvests(rng),
        "licences": [
            {
                "tipo": "Aberta",
                "descricao": "two\r\nlines",
                "link_acesso": "https://terms.example/?a=1",
            },
            {"tipo": "Restrita"},
        ],
        "status_updates": _generate_status_updates(rng),
        "metadata_files": _generate_metadata_files(rng),
        "weather_sites": _with_duplicates(rng, [{}, *sites]),
        "mapping_rules": _generate_mapping_rules(),
        "graph_triples": _generate_graph_triples(rng),
    }
