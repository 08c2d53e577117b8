"""SQL building blocks shared by the reference SQL of several jobs (DuckDB dialect)."""

# Deduplicated episodes: a repeated key keeps the greatest date, then program.
EPISODES_CTE = """
ep AS (
  SELECT podcast, program, date FROM (
    SELECT podcast, program, date,
           row_number() OVER (PARTITION BY podcast
                              ORDER BY date DESC NULLS LAST, program DESC NULLS LAST) AS rn
    FROM podcasts) WHERE rn = 1)"""

# Episodes with a finished article: some row with a non-NULL headline.
DONE_CTE = """
done AS (SELECT DISTINCT podcast FROM articles WHERE headline IS NOT NULL)"""

# Current segments: the latest delivery per (podcast, id) unless its text is NULL.
SEGMENTS_CTE = """
seg AS (
  SELECT podcast, id, text_en FROM (
    SELECT podcast, id, text_en,
           row_number() OVER (PARTITION BY podcast, id
                              ORDER BY ingested_at DESC, text_en DESC NULLS LAST) AS rn
    FROM transcripts) WHERE rn = 1 AND text_en IS NOT NULL)"""

# Assembled transcripts.
ASSEMBLED_CTE = SEGMENTS_CTE + """,
asm AS (
  SELECT podcast, string_agg(text_en, ' ' ORDER BY id) AS transcript, count(*) AS segments
  FROM seg GROUP BY podcast)"""

# Sections of every assembled transcript with the 3000-character limit.
# DuckDB's regex engine rejects {2999,}, hence the three bounded runs.
SECTIONS_CTE = ASSEMBLED_CTE + """,
cut AS (
  SELECT podcast, regexp_extract_all(transcript || ' ', '(?s).{1000}.{1000}.{999}.*?\\. |.+') AS parts
  FROM asm),
cut2 AS (
  SELECT podcast,
         CASE WHEN length(parts[-1]) > 3000 AND suffix(parts[-1], '. ')
              THEN list_append(parts, '') ELSE parts END AS parts
  FROM cut),
sec AS (
  SELECT podcast, CAST(i AS INTEGER) AS section_no, parts[i] AS section,
         CAST(length(parts[i]) AS INTEGER) AS chars,
         CAST(len(parts) AS INTEGER) AS sections,
         CAST(3000 // len(parts) AS INTEGER) AS budget
  FROM cut2, range(1, len(parts) + 1) t(i))"""

# An integer score text: optional white space, sign and ASCII digits.
INTEGER_RE = "^\\s*([+-]?[0-9]+)\\s*$"
