"""SQL that states the expected result of the queries whose result SQL can state exactly.

Each constant is a complete DuckDB query over views named ``combinations``,
``drug_features`` and ``cell_line_features``. The test suite runs them next to
the Spark queries on the same tables and compares the results as multisets.
They are test oracles only; the library never executes them.
"""

# Usable feature keys (all rows of the key identical) and the usable experiments.
CLEAN_ROWS_CTE = """
usable_drugs AS (
    SELECT smiles AS k FROM (SELECT DISTINCT * FROM drug_features)
    WHERE smiles IS NOT NULL GROUP BY smiles HAVING count(*) = 1
),
usable_cells AS (
    SELECT name AS k FROM (SELECT DISTINCT * FROM cell_line_features)
    WHERE name IS NOT NULL GROUP BY name HAVING count(*) = 1
),
clean AS (
    SELECT c.* FROM combinations c
    WHERE NOT (c.drug_a_id IS NOT NULL AND c.drug_b_id IS NOT NULL AND c.drug_a_id = c.drug_b_id)
      AND c.drug_a_id IN (SELECT k FROM usable_drugs)
      AND c.drug_b_id IN (SELECT k FROM usable_drugs)
      AND c.cell_line_id IN (SELECT k FROM usable_cells)
)"""

COMBINATION_COLUMNS = ("experiment_id, drug_a_id, drug_b_id, cell_line_id, synergy, dose_a_um, "
                       "dose_b_um, study, plate_id, replicate, measured_at, loaded_at")

USABLE_EXPERIMENTS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

WITHOUT_MONOTHERAPIES_SQL = """
SELECT * FROM combinations
WHERE NOT (drug_a_id IS NOT NULL AND drug_b_id IS NOT NULL AND drug_a_id = drug_b_id)"""

RANKED_CELL_LINES_CTE = CLEAN_ROWS_CTE + """,
ranked AS (
    SELECT cell_line_id, count(*) AS rows,
           row_number() OVER (ORDER BY count(*) DESC, cell_line_id) AS rank
    FROM clean GROUP BY cell_line_id
)"""

TOP3_CELL_LINE_ROWS_SQL = f"""
WITH {RANKED_CELL_LINES_CTE}
SELECT clean.* FROM clean JOIN ranked USING (cell_line_id) WHERE ranked.rank <= 3"""

TOP10_CELL_LINES_SQL = f"""
WITH {RANKED_CELL_LINES_CTE}
SELECT CAST(rank AS INTEGER) AS rank, cell_line_id, rows FROM ranked WHERE rank <= 10"""

CELL_LINE_FREQUENCIES_SQL = """
SELECT cell_line_id, count(*) AS freq FROM combinations
WHERE cell_line_id IS NOT NULL GROUP BY cell_line_id"""

ROLE_IDS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT DISTINCT 'drug_a' AS role, drug_a_id AS id FROM clean
UNION ALL SELECT DISTINCT 'drug_b', drug_b_id FROM clean
UNION ALL SELECT DISTINCT 'cell_line', cell_line_id FROM clean"""

USED_DRUG_IDS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT drug_a_id AS drug_id FROM clean UNION SELECT drug_b_id FROM clean"""

DRUG_PAIR_SIZES_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT least(drug_a_id, drug_b_id) AS pair_lo, greatest(drug_a_id, drug_b_id) AS pair_hi,
       count(*) AS rows
FROM clean GROUP BY 1, 2"""

MIRRORED_EXPERIMENTS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT {COMBINATION_COLUMNS}, false AS mirrored FROM clean
UNION ALL
SELECT experiment_id, drug_b_id, drug_a_id, cell_line_id, synergy, dose_a_um, dose_b_um,
       study, plate_id, replicate, measured_at, loaded_at, true FROM clean"""

REVERSED_PAIRS_SQL = """
SELECT experiment_id, drug_b_id AS drug_a_id, drug_a_id AS drug_b_id, cell_line_id, synergy,
       dose_a_um, dose_b_um, study, plate_id, replicate, measured_at, loaded_at
FROM combinations"""

DRUG_PAIR_GROUPS_SQL = """
SELECT experiment_id, drug_a_id, drug_b_id,
       least(drug_a_id, drug_b_id) AS pair_lo, greatest(drug_a_id, drug_b_id) AS pair_hi
FROM combinations WHERE drug_a_id IS NOT NULL AND drug_b_id IS NOT NULL"""

DISTINCT_EXPERIMENTS_SQL = """
SELECT DISTINCT ON (experiment_id) * FROM combinations"""

LATE_ROWS_BY_STUDY_SQL = """
SELECT study, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 30 * 86400000000)
           AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(measured_at)) / 86400000000.0 AS max_delay_days
FROM combinations GROUP BY study"""

ROW_STATUS_CTE = """
usable_drugs AS (
    SELECT smiles AS k FROM (SELECT DISTINCT * FROM drug_features)
    WHERE smiles IS NOT NULL GROUP BY smiles HAVING count(*) = 1
),
usable_cells AS (
    SELECT name AS k FROM (SELECT DISTINCT * FROM cell_line_features)
    WHERE name IS NOT NULL GROUP BY name HAVING count(*) = 1
),
status AS (
    SELECT c.*,
        CASE
          WHEN c.drug_a_id IS NOT NULL AND c.drug_b_id IS NOT NULL AND c.drug_a_id = c.drug_b_id
            THEN 'monotherapy'
          WHEN c.drug_a_id IS NULL OR c.drug_b_id IS NULL
               OR c.drug_a_id NOT IN (SELECT k FROM usable_drugs)
               OR c.drug_b_id NOT IN (SELECT k FROM usable_drugs) THEN 'unknown_drug'
          WHEN c.cell_line_id IS NULL OR c.cell_line_id NOT IN (SELECT k FROM usable_cells)
            THEN 'unknown_cell_line'
          ELSE 'ok' END AS status
    FROM combinations c
)"""

ROW_STATUS_SQL = f"WITH {ROW_STATUS_CTE} SELECT * FROM status"

STATUS_COUNTS_SQL = f"WITH {ROW_STATUS_CTE} SELECT status, count(*) AS rows FROM status GROUP BY status"

FEATURE_KEY_CONFLICTS_SQL = """
WITH repeated AS (
    SELECT 'drug_features' AS table_name, smiles AS key_value, count(*) AS rows
    FROM drug_features WHERE smiles IS NOT NULL GROUP BY smiles HAVING count(*) >= 2
    UNION ALL
    SELECT 'cell_line_features', name, count(*)
    FROM cell_line_features WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
),
distinct_rows AS (
    SELECT 'drug_features' AS table_name, smiles AS key_value, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM drug_features) GROUP BY smiles
    UNION ALL
    SELECT 'cell_line_features', name, count(*)
    FROM (SELECT DISTINCT * FROM cell_line_features) GROUP BY name
)
SELECT table_name, key_value, rows, distinct_rows,
       CASE WHEN distinct_rows = 1 THEN 'repeated' ELSE 'conflicting' END AS status
FROM repeated JOIN distinct_rows USING (table_name, key_value)"""

UNKNOWN_ENTITIES_SQL = """
WITH usable_drugs AS (
    SELECT smiles AS k FROM (SELECT DISTINCT * FROM drug_features)
    WHERE smiles IS NOT NULL GROUP BY smiles HAVING count(*) = 1
),
usable_cells AS (
    SELECT name AS k FROM (SELECT DISTINCT * FROM cell_line_features)
    WHERE name IS NOT NULL GROUP BY name HAVING count(*) = 1
)
SELECT 'drug_a' AS role, drug_a_id AS id, count(*) AS rows FROM combinations
WHERE drug_a_id IS NOT NULL AND drug_a_id NOT IN (SELECT k FROM usable_drugs) GROUP BY 2
UNION ALL
SELECT 'drug_b', drug_b_id, count(*) FROM combinations
WHERE drug_b_id IS NOT NULL AND drug_b_id NOT IN (SELECT k FROM usable_drugs) GROUP BY 2
UNION ALL
SELECT 'cell_line', cell_line_id, count(*) FROM combinations
WHERE cell_line_id IS NOT NULL AND cell_line_id NOT IN (SELECT k FROM usable_cells) GROUP BY 2"""

BOTH_ORIENTATION_PAIRS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT least(drug_a_id, drug_b_id) AS pair_lo, greatest(drug_a_id, drug_b_id) AS pair_hi,
       count(*) FILTER (WHERE drug_a_id < drug_b_id) AS rows_lo_first,
       count(*) FILTER (WHERE drug_a_id > drug_b_id) AS rows_hi_first
FROM clean GROUP BY 1, 2
HAVING count(*) FILTER (WHERE drug_a_id < drug_b_id) > 0
   AND count(*) FILTER (WHERE drug_a_id > drug_b_id) > 0"""

REPLICATE_GROUPS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
keyed AS (
    SELECT least(drug_a_id, drug_b_id) AS pair_lo, greatest(drug_a_id, drug_b_id) AS pair_hi,
           cell_line_id, experiment_id, synergy FROM clean
),
per_experiment AS (
    SELECT pair_lo, pair_hi, cell_line_id, experiment_id, any_value(synergy) AS synergy
    FROM keyed GROUP BY ALL
),
means AS (
    SELECT pair_lo, pair_hi, cell_line_id, count(*) AS experiments,
           avg(synergy) FILTER (WHERE synergy IS NOT NULL AND NOT isnan(synergy)) AS mean_synergy
    FROM per_experiment GROUP BY ALL
)
SELECT m.pair_lo, m.pair_hi, m.cell_line_id, m.experiments, r.rows, m.mean_synergy
FROM means m JOIN (SELECT pair_lo, pair_hi, cell_line_id, count(*) AS rows FROM keyed GROUP BY ALL) r
  USING (pair_lo, pair_hi, cell_line_id)
WHERE m.experiments >= 2"""

MISSING_RESPONSES_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT cell_line_id, count(*) AS rows,
       count(*) FILTER (WHERE synergy IS NULL) AS null_synergy,
       count(*) FILTER (WHERE isnan(synergy)) AS nan_synergy
FROM clean GROUP BY cell_line_id"""

DRUG_ROLE_COUNTS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
uses AS (
    SELECT drug_a_id AS drug_id, drug_b_id AS partner, 1 AS is_a, 0 AS is_b FROM clean
    UNION ALL
    SELECT drug_b_id, drug_a_id, 0, 1 FROM clean
)
SELECT drug_id, sum(is_a) AS as_a, sum(is_b) AS as_b, count(DISTINCT partner) AS partners
FROM uses GROUP BY drug_id"""

CELL_LINE_COVERAGE_SQL = f"""
WITH {CLEAN_ROWS_CTE},
drugs AS (
    SELECT cell_line_id, count(DISTINCT d) AS drugs FROM (
        SELECT cell_line_id, drug_a_id AS d FROM clean
        UNION ALL SELECT cell_line_id, drug_b_id FROM clean) GROUP BY cell_line_id
)
SELECT cell_line_id, count(*) AS rows, any_value(drugs.drugs) AS drugs,
       count(DISTINCT (least(drug_a_id, drug_b_id), greatest(drug_a_id, drug_b_id))) AS pairs
FROM clean JOIN drugs USING (cell_line_id) GROUP BY cell_line_id"""

TOP_N_COVERAGE_SQL = f"""
WITH {RANKED_CELL_LINES_CTE},
keyed AS (
    SELECT ranked.rank, least(drug_a_id, drug_b_id) AS lo, greatest(drug_a_id, drug_b_id) AS hi
    FROM clean JOIN ranked USING (cell_line_id)
),
first_rank AS (SELECT lo, hi, min(rank) AS r FROM keyed GROUP BY lo, hi),
per_rank AS (
    SELECT ranked.rank, ranked.rows,
           (SELECT count(*) FROM first_rank WHERE r = ranked.rank) AS new_pairs
    FROM ranked
)
SELECT CAST(rank AS INTEGER) AS n,
       CAST(sum(rows) OVER (ORDER BY rank) AS BIGINT) AS rows,
       CAST(sum(new_pairs) OVER (ORDER BY rank) AS BIGINT) AS pairs
FROM per_rank"""

MEAN_BASELINE_SQL = f"""
WITH {CLEAN_ROWS_CTE},
labelled AS (
    SELECT CAST(1 + experiment_id % 5 AS INTEGER) AS fold, synergy FROM clean
    WHERE synergy IS NOT NULL AND NOT isnan(synergy)
),
folds AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(fold)),
pred AS (
    SELECT f.fold, (SELECT avg(synergy) FROM labelled l WHERE l.fold <> f.fold) AS prediction
    FROM folds f
)
SELECT p.fold, count(l.synergy) AS n_test, p.prediction,
       sqrt(avg((l.synergy - p.prediction) * (l.synergy - p.prediction))) AS rmse
FROM pred p LEFT JOIN labelled l ON l.fold = p.fold
GROUP BY p.fold, p.prediction"""

CELL_LINE_MEAN_BASELINE_SQL = f"""
WITH {CLEAN_ROWS_CTE},
labelled AS (
    SELECT CAST(1 + experiment_id % 5 AS INTEGER) AS fold, cell_line_id, synergy FROM clean
    WHERE synergy IS NOT NULL AND NOT isnan(synergy)
),
folds AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(fold)),
overall AS (
    SELECT f.fold, (SELECT avg(synergy) FROM labelled l WHERE l.fold <> f.fold) AS m FROM folds f
),
per_cell AS (
    SELECT f.fold, l.cell_line_id, avg(l.synergy) AS m
    FROM folds f JOIN labelled l ON l.fold <> f.fold GROUP BY f.fold, l.cell_line_id
),
scored AS (
    SELECT t.fold, t.synergy, coalesce(pc.m, o.m) AS prediction
    FROM labelled t JOIN overall o ON o.fold = t.fold
    LEFT JOIN per_cell pc ON pc.fold = t.fold AND pc.cell_line_id = t.cell_line_id
)
SELECT f.fold, count(s.synergy) AS n_test,
       sqrt(avg((s.synergy - s.prediction) * (s.synergy - s.prediction))) AS rmse
FROM folds f LEFT JOIN scored s ON s.fold = f.fold GROUP BY f.fold"""

CUSTOM_SPLIT_DATASET_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT {COMBINATION_COLUMNS}, CAST(1 + experiment_id % 5 AS INTEGER) AS fold, false AS mirrored
FROM clean
UNION ALL
SELECT experiment_id, drug_b_id, drug_a_id, cell_line_id, synergy, dose_a_um, dose_b_um, study,
       plate_id, replicate, measured_at, loaded_at, CAST(1 + experiment_id % 5 AS INTEGER), true
FROM clean"""

KNOWN_ENTITY_ROWS_SQL = """
WITH usable_drugs AS (
    SELECT smiles AS k FROM (SELECT DISTINCT * FROM drug_features)
    WHERE smiles IS NOT NULL GROUP BY smiles HAVING count(*) = 1
),
usable_cells AS (
    SELECT name AS k FROM (SELECT DISTINCT * FROM cell_line_features)
    WHERE name IS NOT NULL GROUP BY name HAVING count(*) = 1
)
SELECT * FROM combinations
WHERE drug_a_id IN (SELECT k FROM usable_drugs) AND drug_b_id IN (SELECT k FROM usable_drugs)
  AND cell_line_id IN (SELECT k FROM usable_cells)"""

# Running totals per subject, looked up at the last load before the measurement.
EXPERIMENT_HISTORY_SQL = f"""
WITH {CLEAN_ROWS_CTE},
known AS (
    SELECT DISTINCT ON (experiment_id) * FROM clean WHERE synergy IS NOT NULL AND NOT isnan(synergy)
),
entries AS (
    SELECT 'drug:' || drug_a_id AS k, loaded_at, synergy FROM known
    UNION ALL SELECT 'drug:' || drug_b_id, loaded_at, synergy FROM known
    UNION ALL SELECT 'pair:' || least(drug_a_id, drug_b_id) || chr(1) || greatest(drug_a_id, drug_b_id), loaded_at, synergy FROM known
    UNION ALL SELECT 'line:' || cell_line_id, loaded_at, synergy FROM known
),
totals AS (
    SELECT DISTINCT k, loaded_at, count(*) OVER w AS n, avg(synergy) OVER w AS mean FROM entries
    WINDOW w AS (PARTITION BY k ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT experiment_id,
       coalesce(a.n, 0) AS drug_a_n, a.mean AS drug_a_mean, coalesce(b.n, 0) AS drug_b_n, b.mean AS drug_b_mean,
       coalesce(p.n, 0) AS pair_n, p.mean AS pair_mean, coalesce(l.n, 0) AS cell_line_n, l.mean AS cell_line_mean
FROM clean c
ASOF LEFT JOIN totals a ON a.k = 'drug:' || c.drug_a_id AND c.measured_at > a.loaded_at
ASOF LEFT JOIN totals b ON b.k = 'drug:' || c.drug_b_id AND c.measured_at > b.loaded_at
ASOF LEFT JOIN totals p ON p.k = 'pair:' || least(c.drug_a_id, c.drug_b_id) || chr(1) || greatest(c.drug_a_id, c.drug_b_id)
                       AND c.measured_at > p.loaded_at
ASOF LEFT JOIN totals l ON l.k = 'line:' || c.cell_line_id AND c.measured_at > l.loaded_at"""

MISSPELT_IDS_CTE = CLEAN_ROWS_CTE + r""",
drug_keys AS (
    SELECT DISTINCT smiles AS k, regexp_replace(smiles, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS form
    FROM drug_features WHERE smiles IS NOT NULL
),
line_keys AS (
    SELECT DISTINCT name AS k, lower(upper(regexp_replace(name, '[\t-\r \x{85}\p{Z}\x{2010}\x{2011}-]', '', 'g'))) AS form
    FROM cell_line_features WHERE name IS NOT NULL
),
drug_ids AS (SELECT drug_a_id AS id FROM combinations UNION SELECT drug_b_id FROM combinations),
line_ids AS (SELECT DISTINCT cell_line_id AS id FROM combinations),
misspelt AS (
    SELECT 'drug' AS kind, id, k FROM drug_ids JOIN drug_keys
        ON form = regexp_replace(id, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')
    WHERE id NOT IN (SELECT k FROM drug_keys)
    UNION ALL
    SELECT 'cell_line', id, k FROM line_ids JOIN line_keys
        ON form = lower(upper(regexp_replace(id, '[\t-\r \x{85}\p{Z}\x{2010}\x{2011}-]', '', 'g')))
    WHERE id NOT IN (SELECT k FROM line_keys)
)"""

AMBIGUOUS_IDS_SQL = f"""
WITH {MISSPELT_IDS_CTE}
SELECT kind, id, k AS key FROM misspelt QUALIFY count(*) OVER (PARTITION BY kind, id) > 1"""

RECOVERED_EXPERIMENTS_SQL = f"""
WITH {MISSPELT_IDS_CTE},
fixes AS (SELECT kind, id, min(k) AS k FROM misspelt GROUP BY kind, id HAVING count(*) = 1),
fixed AS (
    SELECT experiment_id, coalesce(a.k, drug_a_id) AS drug_a_id, coalesce(b.k, drug_b_id) AS drug_b_id,
           coalesce(l.k, cell_line_id) AS cell_line_id, drug_a_id AS recorded_drug_a_id,
           drug_b_id AS recorded_drug_b_id, cell_line_id AS recorded_cell_line_id
    FROM combinations c
    LEFT JOIN fixes a ON a.kind = 'drug' AND a.id = c.drug_a_id
    LEFT JOIN fixes b ON b.kind = 'drug' AND b.id = c.drug_b_id
    LEFT JOIN fixes l ON l.kind = 'cell_line' AND l.id = c.cell_line_id
    WHERE coalesce(a.k, b.k, l.k) IS NOT NULL
)
SELECT * FROM fixed
WHERE drug_a_id <> drug_b_id AND drug_a_id IN (SELECT k FROM usable_drugs) AND drug_b_id IN (SELECT k FROM usable_drugs)
  AND cell_line_id IN (SELECT k FROM usable_cells)"""
