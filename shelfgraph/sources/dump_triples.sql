-- Triples of a dump, for DuckDB over the views dump_lines and iri_prefixes.
-- Decodes the escapes \" \\ \n \t \r of literal text, and \uXXXX where a text has one and is a JSON string.
WITH bases AS (
    SELECT list(iri ORDER BY length(iri) DESC) AS b FROM iri_prefixes
), parsed AS (
    SELECT line_no, file_name, line,
           regexp_matches(line, '^\s*(#.*)?$', 's') AS skipped,
           regexp_extract(line,
               '^(<[^>]*>|_:\S+)[ \t]+<([^>]*)>[ \t]+(?:(<[^>]*>|_:\S+)|"(.*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>]*)>)?)[ \t]*\.[ \t]*$',
               ['s', 'p', 'o', 'lit', 'tag', 'dt'], 's') AS g
    FROM dump_lines
), statements AS (
    SELECT line_no,
           CASE WHEN starts_with(g.s, '<') THEN g.s[2:-2] ELSE g.s END AS s,
           g.p AS p,
           CASE WHEN starts_with(g.o, '<') THEN g.o[2:-2] ELSE g.o END AS o,
           g.o = '' AS is_literal,
           g.lit AS lit, nullif(g.tag, '') AS lang, nullif(g.dt, '') AS dt
    FROM parsed WHERE NOT skipped AND g.s <> ''
), compacted AS (
    SELECT line_no,
           s,
           p, o, is_literal, lit, lang, dt,
           list_filter(bases.b, lambda x: starts_with(s, x))[1] AS sb,
           list_filter(bases.b, lambda x: starts_with(p, x))[1] AS pb,
           list_filter(bases.b, lambda x: starts_with(o, x))[1] AS ob,
           list_filter(bases.b, lambda x: starts_with(dt, x))[1] AS db
    FROM statements, bases
)
SELECT line_no,
       CASE WHEN starts_with(s, '_:') OR sb IS NULL THEN s ELSE s[length(sb) + 1:] END AS subject,
       CASE WHEN pb IS NULL THEN p ELSE p[length(pb) + 1:] END AS predicate,
       CASE WHEN is_literal AND contains(lit, '\u') AND json_valid('["' || lit || '"]')
                THEN json_extract_string('["' || lit || '"]', '$[0]')
            WHEN is_literal THEN
           replace(replace(replace(replace(replace(replace(lit,
               '\\', chr(57344)), '\"', '"'), '\n', chr(10)), '\t', chr(9)), '\r', chr(13)), chr(57344), '\')
            WHEN starts_with(o, '_:') OR ob IS NULL THEN o
            ELSE o[length(ob) + 1:] END AS object,
       is_literal, lang,
       CASE WHEN db IS NULL THEN dt ELSE dt[length(db) + 1:] END AS datatype
FROM compacted
