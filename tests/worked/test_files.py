"""File ingestion tests with hand-computed results. The files and their malformed records are synthetic."""

from tests.helpers import assert_same_rows


def file(file_name, *lines, first=1):
    return [
        (file_name, line_number, line) for line_number, line in enumerate(lines, first)
    ]


PROFILE_FILES = [
    *file(
        "profils/usual",
        "\ufeffcode_stif_arret;code_stif_trns;libelle_arret;cat_jour;trnc_horr_60;pourcentage_validations",
        " 07 ;A ;Gare;JOHV;8H-9H; -1.5",
        "8;A;Pont;JOHV;8H-9H;1,5",
        "9;A",
        "",
        "9;A;Long;JOHV;8H-9H;1;",
    ),
    *file(
        "profils/drifted",
        "id_station;pourcentage_validations",
        "5;2",
        "id_station;pourcentage_validations",
    ),
    *file("profils/headless", "1;A;Gare;JOHV;8H-9H;1", first=2),
]


def test_profile_file_load_drops_malformed_rows(run):
    actual = run("profile_file_load", fichiers_csv=PROFILE_FILES)
    assert_same_rows(
        actual, [("profils/usual", 2, "A ", 7, "Gare", "8H-9H", -1.5, "JOHV")]
    )


def test_lenient_profile_ingest_fills_defaults_and_skips_rows_with_extra_fields(run):
    assert_same_rows(
        run("lenient_profile_ingest", fichiers_csv=PROFILE_FILES),
        [
            ("profils/usual", 2, "A ", 7, "8H-9H", "JOHV", -1.5),
            ("profils/usual", 3, "A", 8, "8H-9H", "JOHV", 0.0),
            ("profils/usual", 4, "A", 9, "", "", 0.0),
            ("profils/drifted", 2, "", 5, "", "", 2.0),
            ("profils/drifted", 3, "", 0, "", "", 0.0),
        ],
    )


def test_punctuality_file_ranking_ranks_across_files_with_gaps_after_ties(run):
    standard_file = file(
        "ponctualite/a",
        "Date;Ligne;Nom de la ligne;Taux de ponctualité",
        "2024-01;A;a;90,5",
        "2024-01;B;;80",
    )
    schema_drift_file = file(
        "ponctualite/b",
        "Taux de ponctualité (%); Date ",
        "90.5;2024-01",
        "n/a;2024-01",
        "99;",
    )
    assert_same_rows(
        run("punctuality_file_ranking", fichiers_csv=standard_file + schema_drift_file),
        [
            ("ponctualite/a", 2, "2024-01", "A", "a", 90.5, 1),
            ("ponctualite/b", 2, "2024-01", None, None, 90.5, 1),
            ("ponctualite/a", 3, "2024-01", "B", None, 80.0, 3),
            ("ponctualite/b", 3, "2024-01", None, None, None, None),
            ("ponctualite/b", 4, None, None, None, 99.0, None),
        ],
    )
