"""Business vocabulary of the reconciliation: families, required columns,
unit codes, labels and report layouts.

Generic operators receive these values as parameters; only the plans read
this module.  Values are those the exports and the delivered reports use.
"""

from __future__ import annotations

# File families and the lower-case keywords that select them by file name,
# grouped by the kind of export folder they live in.
MAIN_FAMILIES: dict[str, tuple[str, ...]] = {
    "clinical": ("orbis",),
    "admin_stays": ("hospit", "nouveaune", "nouveau", "ortho"),
    "admin_sessions": ("chimio", "dialyse"),
}
TRIPLE_FAMILIES: dict[str, tuple[str, ...]] = {
    "tw_admin": ("hexa",),
    "tw_clinical": ("orbis",),
    "tw_procedures": ("dxcare",),
}
FOLDER_KINDS: dict[str, dict[str, tuple[str, ...]]] = {
    "main": MAIN_FAMILIES,
    "triple": TRIPLE_FAMILIES,
}

# Header cells each family must hold (after trimming), in reporting order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "clinical": (
        "N° Hospit", "Entrée le", "Sortie le", "Nom", "Prénom", "Né(e) le",
        "UM", "Exclu", "Comm. codif. in", "Comm. ctrl. DIM",
    ),
    "admin_stays": ("Date", "Nom/Prénom", "Date de naissance", "Dossier", "Date entrée"),
    "admin_sessions": ("Nom/Prénom", "Date de naissance", "N° Dossier", "Date"),
    "tw_admin": ("IPP", "NDA", "DATE_ADM"),
    "tw_clinical": ("IPP_PATIENT", "NUM_SEJOUR", "DATE_DOCUMENT"),
    "tw_procedures": ("ID_PAT", "NUM_VENUE", "DATE_REALISATION"),
}

# Row table holding each family's lines.
FAMILY_TABLES: dict[str, str] = {
    "clinical": "clinical_export",
    "admin_stays": "admin_stays",
    "admin_sessions": "admin_sessions",
    "tw_admin": "admin_visits",
    "tw_clinical": "clinical_documents",
    "tw_procedures": "procedure_acts",
}

# Where each column of a row table stands in its family's files: header cells
# after trimming, the second of a repeated name with ".1".
COLUMN_HEADERS: dict[str, dict[str, str]] = {
    "clinical": {
        "stay_id": "N° Hospit", "admit_date": "Entrée le", "origin": "Prov", "discharge_date": "Sortie le",
        "destination": "Dest", "last_name": "Nom", "first_name": "Prénom", "birth_date": "Né(e) le",
        "main_diagnosis": "Diagnostic prin", "linked_diagnosis": "Diag. Relié", "ghs_value": "Val. GHS",
        "stay_length": "Durée", "visit_date": "Entrée le.1", "visit_end": "Sortie le.1", "visit_length": "Durée.1",
        "excluded": "Exclu", "unit": "UM", "age": "Age", "coding_comment": "Comm. codif. in",
        "review_comment": "Comm. ctrl. DIM",
    },
    "admin_stays": {
        "discharge_date": "Date", "full_name": "Nom/Prénom", "birth_name": "Nom de Naissance", "sex": "Sexe",
        "birth_date": "Date de naissance", "comment": "Commentaire", "stay_id": "Dossier", "care_unit": "UF",
        "entry_mode": "Mode", "admit_date": "Date entrée", "exit_mode": "Mode.1",
    },
    "admin_sessions": {
        "full_name": "Nom/Prénom", "birth_name": "Nom de Naissance", "sex": "Sexe", "birth_date": "Date de naissance",
        "stay_id": "N° Dossier", "visit_date": "Date", "mode_nature": "Mod/Nat", "comment": "Commentaire",
        "session_type": "Type", "care_unit": "UF", "lodging": "Héber", "building": "Bâtiment", "room_bed": "Chambre/Lit",
    },
    "tw_admin": {
        "patient_id": "IPP", "stay_id": "NDA", "admit_date": "DATE_ADM", "discharge_date": "DATE_SORTIE",
        "lodging_unit": "UF_HEBERGEMENT", "entry_mode": "MODE_ENTREE", "admin_status": "STATUT_ADM",
    },
    "tw_clinical": {
        "patient_id": "IPP_PATIENT", "stay_id": "NUM_SEJOUR", "doc_id": "ID_DOC", "doc_type": "TYPE_DOCUMENT",
        "doc_date": "DATE_DOCUMENT", "doc_status": "STATUT_DOC", "signer": "MEDECIN_SIGNATAIRE",
    },
    "tw_procedures": {
        "patient_id": "ID_PAT", "stay_id": "NUM_VENUE", "act_id": "ID_ACTE", "act_label": "LIBELLE_ACTE",
        "performed_at": "DATE_REALISATION", "exec_service": "SERVICE_EXEC", "act_status": "STATUT_ACTE",
    },
}

# Header cell whose second copy carries the per-movement visit date.
MOVEMENT_HEADER = "Entrée le"

# Medical unit rules: the excluded unit (matched as a substring of the raw
# unit) and the unit codes whose lines are treatment sessions.
EXCLUDED_UNIT = "1402"
SESSION_UNITS: tuple[str, ...] = ("1400", "1401", "1048")

# Gap labels: the clinical system is "Orbis", the administrative "Hexagone".
MISSING_IN_ADMIN = "Manquant dans Hexagone"
MISSING_IN_CLINICAL = "Manquant dans Orbis"
CLINICAL_NAME = "Orbis"
SHIFTED = "Décalée"
FOUND_YES = "Oui"
FOUND_NO = "Non"
NO_SOURCE = "Aucun"

# Three-way check: system names in reporting order and the status labels.
ADMIN_SYSTEM = "Hexagone"
CLINICAL_SYSTEM = "Orbis"
PROCEDURE_SYSTEM = "DxCare"
STATUS_GHOST = "Alerte : Dossier fantôme GAM"
STATUS_NO_CLINICAL = "Alerte : Aucune trace clinique"
STATUS_PARTIAL = "Info : Manque dans un logiciel"
STATUS_OK = "OK"
STATUS_UNKNOWN = "[Inconnu]"

# Report file stems.
STAY_GAPS_STEM = "Tri_1_Ecarts_Hospit"
SESSION_GAPS_STEM = "Tri_2_Ecarts_Seances"
MISSING_DISCHARGE_STEM = "Tri_3_Sans_Date_Sortie"
SUMMARY_STEM = "Synthese_Conciliation"
THREE_WAY_STEM = "Rapport_Exhaustivite"
SET_ASIDE_STEM = "Fichiers_Ecartes"

# Summary counters: (position, section, indicator).
SECTION_INPUTS = "DONNEES EN ENTREE"
SECTION_STAYS = "TRI 1 - ECARTS HOSPITALISATIONS"
SECTION_SESSIONS = "TRI 2 - ECARTS SEANCES"
SECTION_DISCHARGE = "TRI 3 - DATES DE SORTIE MANQUANTES"
SUMMARY_COUNTERS: tuple[tuple[int, str, str], ...] = (
    (1, SECTION_INPUTS, "Lignes Orbis (brut)"),
    (2, SECTION_INPUTS, "Lignes Orbis (apres exclusion UM 1402)"),
    (3, SECTION_INPUTS, "Lignes Orbis Hospitalisations (sejours uniques)"),
    (4, SECTION_INPUTS, "Lignes Orbis Seances"),
    (5, SECTION_INPUTS, "Lignes Hexagone Hospitalisations"),
    (6, SECTION_INPUTS, "Lignes Hexagone Seances"),
    (7, SECTION_STAYS, "Anomalies totales"),
    (8, SECTION_STAYS, "Manquant dans Hexagone"),
    (9, SECTION_STAYS, "Manquant dans Orbis"),
    (10, SECTION_SESSIONS, "Anomalies totales"),
    (11, SECTION_SESSIONS, "Manquant dans Hexagone"),
    (12, SECTION_SESSIONS, "Manquant dans Orbis"),
    (13, SECTION_DISCHARGE, "Anomalies totales"),
    (14, SECTION_DISCHARGE, "Date trouvee dans un autre fichier"),
    (15, SECTION_DISCHARGE, "Date absente partout"),
)
SUMMARY_RUN_LABEL = "Date du traitement"
SUMMARY_SEPARATOR = "---"

# Display headers of the delivered reports, in column order, paired with
# the column each shows.
STAY_GAPS_DISPLAY: tuple[tuple[str, str], ...] = (
    ("NDA", "stay_id"), ("Nom", "last_name"), ("Prénom", "first_name"),
    ("Date Naissance", "birth_date"), ("Date entrée", "admit_date"),
    ("Date sortie", "discharge_date"), ("Origine de l'écart", "gap_origin"),
    ("Exclu", "excluded"), ("Comm. codif. in", "coding_comment"),
    ("Comm. ctrl. DIM", "review_comment"),
)
SESSION_GAPS_DISPLAY: tuple[tuple[str, str], ...] = (
    ("NDA", "stay_id"), ("Nom", "last_name"), ("Prénom", "first_name"),
    ("Date Naissance", "birth_date"), ("Date de venue", "visit_date"),
    ("Origine de l'écart", "gap_origin"), ("Exclu", "excluded"),
    ("Comm. codif. in", "coding_comment"), ("Comm. ctrl. DIM", "review_comment"),
)
MISSING_DISCHARGE_DISPLAY: tuple[tuple[str, str], ...] = (
    ("NDA", "stay_id"), ("Nom", "last_name"), ("Prénom", "first_name"),
    ("Date naissance", "birth_date"), ("Date entrée", "admit_date"),
    ("Date sortie", "discharge_date"), ("Date trouvée ailleurs ?", "found_elsewhere"),
    ("Source de la date", "date_source"), ("Exclu", "excluded"),
    ("Comm. codif. in", "coding_comment"), ("Comm. ctrl. DIM", "review_comment"),
)
SUMMARY_DISPLAY: tuple[tuple[str, str], ...] = (
    ("Indicateur", "Indicateur"), ("Valeur", "Valeur"),
)
THREE_WAY_DISPLAY: tuple[tuple[str, str], ...] = (
    ("Statut", "status"), ("IPP", "patient_id"), ("IEP", "stay_id"),
    ("Logiciels_trouves", "found_in"), ("Date_Ref_GAM", "admin_ts"),
    ("Date_Ref_Orbis", "clinical_ts"), ("Date_Ref_DxCare", "procedures_ts"),
)

# Display formats.
DAY_DISPLAY_FORMAT = "dd/MM/yyyy"
RUN_TIME_DISPLAY_FORMAT = "dd/MM/yyyy HH:mm"

# Column-width layout: padding added to the longest text and the cap.
WIDTH_PADDING = 4
WIDTH_CAP = 40

# Width used to zero-pad three-way patient and stay numbers.
KEY_WIDTH = 10
