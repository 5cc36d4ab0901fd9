"""Generate a small raw zone with many edge cases.

All names and malformed text are synthetic. Values are drawn from short lists, so duplicate keys,
tied timestamps and boundary values are common. One hot key covers a third of each large feed.
"""

from datetime import datetime, timedelta
from random import Random

BLANKS = [None, "", "  "]
NAMES = [
    "Gestão Pública",
    "GESTAO  PUBLICA",
    " gestão publica ",
    "Gestao Publicas",
    "Getsao Publica",
    "Gestão Pública",
    "Bacharelado em Direito",
    "Bacharelado em Direto",
    "Direito\t",
    "Artes \U0001f3a8",
    "Artes Ａ",
    "a",
    "Nota\n" + "muito longa " * 300 + "fim",
    "Nota\n" + "muito longa " * 300 + "fin",
    *BLANKS,
]
PERSON_NAMES = [
    "Ana Lúz",
    "ANA LUZ",
    "Ana Luzia",
    "Ana Luziana",
    "Bo Rux",
    "A DEFINIR",
    "A Definir ",
]
NUMBERS = [
    "24",
    " 36 ",
    "+48",
    "12.5",
    "0",
    "-1",
    "3600",
    "12,5",
    "1e3",
    "NaN",
    "6.",
    "7\n",
]
REGISTRY_NUMBERS = [
    "7",
    "007",
    " 8",
    "9",
    "0",
    "-7",
    "7.0",
    "9223372036854775807",
    "9223372036854775808",
]
SHIFTS = ["M", "Manhã", "N", "Noite", " N", "n", "manha", "X"]
MODES = ["P", "EAD", "ead", "E", "P "]
CAMPUSES = ["U1", "U2", "U3", "U4", " U1", "u2", *BLANKS]
OPERATIONS = ["I", "I", "U", "U", "U", "U", "D", "u", "D ", None]
INVALID_TIMESTAMPS = [
    "junk",
    "2024-03-05 10:00:00",
    "25/03/2024 10:00:00",
    "03/05/2024",
    "02/30/2024 10:00:00",
    "03/05/2024 24:00:00",
    "03/05/2024 23:59:60",
    "3/5/2024 10:00:00",
    " 03/05/2024 10:00:00",
    "03/05/2024 10:00:00\n",
    "03/05/2024 10:00:00.",
    "03/05/2024 10:00:00.1234",
    *BLANKS,
]

# Landing timestamps cluster around the feed cutoffs set by the jobs' default parameters.
LANDINGS = [
    datetime(2024, month, day) for month, day in [(3, 1), (3, 16), (4, 3), (6, 24)]
]
LANDING_HOURS = [-48, -6, -0.5, 0, 0, 0.5, 6, 48, 49]
LAG_HOURS = [-1, 0, 0, 0.5, 1, 2, 24, 25, 48, 2_000, 30_000]

CODE_MAPS = {
    "camcod": {"U1": "10", "U2": "10", "U3": "30"},
    "turno": {
        None: "SEM",
        "M": "DIURNO",
        "Manhã": "DIURNO",
        "N": "NOTURNO",
        "Noite": "NOTURNO",
    },
    "modalidade": {
        None: "SEM",
        "P": "LOCAL",
        "EAD": "DISTANCIA",
        "Ead": "MISTO",
        "N": "MISTO",
    },
}


def _generate_keys(count):
    return [str(number) for number in range(1, count + 1)] + [
        "01",
        " 1",
        "02",
        "",
        None,
    ]


def _generate_skewed_keys(count):
    return _generate_keys(count) + ["1"] * (count // 2)


def _generate_feed(rng, num_changes, **column_choices):
    """Generate change records in landing order, with repeated payloads and duplicate deliveries."""
    rows = []
    for change_id in rng.sample(range(num_changes), num_changes):
        values = {name: rng.choice(options) for name, options in column_choices.items()}
        if rows and rng.random() < 0.25:
            values = {name: rows[-1][name] for name in column_choices}
        landed_at = rng.choice(LANDINGS) + timedelta(hours=rng.choice(LANDING_HOURS))
        changed_at = landed_at - timedelta(hours=rng.choice(LAG_HOURS))
        raw_timestamp = f"{changed_at:%m/%d/%Y %H:%M:%S}" + rng.choice(
            ["", "", "", ".0", ".5", ".001"]
        )
        if rng.random() < 0.15:
            raw_timestamp = rng.choice(INVALID_TIMESTAMPS)
        timestamps = {
            "dt_atlz": raw_timestamp,
            "dt_insr": raw_timestamp,
            "landed_at": landed_at,
        }
        rows += [{"change_id": change_id, **values, **timestamps}] * rng.choice(
            [1] * 9 + [2]
        )
    return sorted(rows, key=lambda row: row["landed_at"])


def generate_edge_case_tables(seed=1):
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        **_generate_speciality_tables(rng),
        **_generate_offer_tables(rng),
        **_generate_customer_tables(rng),
        "code_maps": [
            {"map_name": map_name, "raw_code": raw_code, "std_code": std_code}
            for map_name, entries in CODE_MAPS.items()
            for raw_code, std_code in entries.items()
        ],
    }


def _generate_speciality_tables(rng):
    return {
        "specialities": _generate_feed(
            rng,
            600,
            espcod=_generate_skewed_keys(90),
            espcampus=CAMPUSES[:3] * 2 + CAMPUSES,
            curcod=_generate_skewed_keys(40),
            espdesc=NAMES,
            espturno=SHIFTS + BLANKS,
            espduracao=NUMBERS + BLANKS,
            espduracaomaxima=NUMBERS + BLANKS,
            esptipo=["Bacharelado", "Técnico", " Técnico", *BLANKS],
            espcodmec=REGISTRY_NUMBERS + BLANKS * 8,
            espdescexibicao=NAMES,
            sgcontcodigoctb=["3.1", "3.2", None],
            sgcustcodigoctb=["001", None],
            espmodalidade=MODES + BLANKS,
            sist_orig=["ACAD", None],
            tp_oper=OPERATIONS,
        ),
        "unit_mappings": _generate_feed(
            rng,
            200,
            cd_unidade=CAMPUSES[:3] * 4 + CAMPUSES,
            cd_especialidade=_generate_keys(90),
            ds_turno=SHIFTS[:4] + BLANKS,
            ds_modalidade=MODES[:2] + BLANKS,
            fl_migrar=["1", "0", " 1 ", "01", "S", "2", "1.0", "2147483648", *BLANKS],
            ds_especialidade_mkt=NAMES[:6] + BLANKS,
        ),
        "courses": _generate_feed(
            rng, 70, curcod=_generate_keys(36), corcod=_generate_skewed_keys(22)
        ),
        "coordinators": _generate_feed(
            rng, 50, corcod=_generate_keys(20), cornomechefe=PERSON_NAMES * 2 + BLANKS
        ),
    }


def _generate_offer_tables(rng):
    return {
        "ed_courses": _generate_feed(
            rng,
            150,
            ecur_cd=_generate_skewed_keys(40),
            ecur_nm=[*NAMES, "Gestao Publcia", "Direito", "Química", "abc"],
            ecur_tp_turno=SHIFTS + BLANKS,
            tpcs_cd=_generate_keys(6),
            tp_oper=OPERATIONS,
        ),
        "ed_modules": _generate_feed(
            rng, 120, modu_cd=_generate_keys(60), ecur_cd=_generate_keys(42)
        ),
        "ed_history": _generate_feed(
            rng, 300, modu_cd=_generate_skewed_keys(64), tpof_cd=_generate_keys(6)
        ),
        "ed_offer_types": _generate_feed(
            rng, 16, tpof_cd=_generate_keys(5), tpof_ds=MODES + BLANKS
        ),
        "ed_course_types": _generate_feed(
            rng, 16, tpcs_cd=_generate_keys(5), tpcs_ds=["Bacharelado", *BLANKS]
        ),
    }


def _generate_customer_tables(rng):
    segments = ["AUTOMOBILE", "HOUSEHOLD", "BUILDING", "machinery", None]
    return {
        "customer": [
            {
                "c_custkey": key,
                "c_name": rng.choice(PERSON_NAMES + BLANKS),
                "c_nationkey": rng.choice([0, 1, 2, 3, None]),
                "c_mktsegment": rng.choice(segments),
            }
            for key in range(-1, 20)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([*range(12), None]),
                "o_orderstatus": rng.choice(["O", "F", None]),
                "o_orderdate": rng.choice([*LANDINGS[:2], None]),
            }
            for key in range(40)
        ],
        "nation": [{"n_nationkey": key, "n_regionkey": key} for key in range(3)],
        "region": [
            {"r_regionkey": 0, "r_name": "NORTH"},
            {"r_regionkey": 1, "r_name": "SOUTH"},
        ],
    }
