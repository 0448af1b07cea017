-- Rejected lines of a dump, for DuckDB over the view dump_lines: lines that are not
-- blank, white space or comments and do not match the statement grammar.
SELECT line_no, file_name, line
FROM dump_lines
WHERE NOT regexp_matches(line, '^\s*(#.*)?$', 's')
  AND NOT regexp_matches(line,
      '^(<[^>]*>|_:\S+)[ \t]+<([^>]*)>[ \t]+(?:(<[^>]*>|_:\S+)|"(.*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>]*)>)?)[ \t]*\.[ \t]*$',
      's')
