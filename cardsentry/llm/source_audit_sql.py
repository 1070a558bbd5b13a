"""DuckDB SQL for the comparison of sources, over the table ``documents``."""

SOURCE_GAPS_SQL = r"""
with docs as (
  select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents),
words as (
  select id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs),
kept as (
  select lang, term, count(*)::hugeint as total from words group by all having count(distinct id) >= 3),
sizes as (select lang, count(*)::hugeint as v, sum(total)::hugeint as n from kept group by lang),
counts as (select lang, source, term, count(*)::hugeint as c from words join kept using (lang, term) group by all),
totals as (select lang, source, sum(c)::hugeint as n from counts group by all),
every as (
  select g.lang, g.source, k.term, coalesce(c.c, 0)::hugeint as c,
         1 + 1000000000::hugeint * (coalesce(c.c, 0) + 1) // (coalesce(t.n, 0) + s.v) as p,
         1 + 1000000000::hugeint * (k.total + 1) // (s.n + s.v) as whole
  from (select distinct lang, source from docs) g join kept k using (lang) join sizes s using (lang)
  left join totals t using (lang, source) left join counts c using (lang, source, term)),
gaps as (
  select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // b.p)::hugeint as value
  from every a join every b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all),
pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(g.value, 0) as value
  from (select distinct lang, source from docs) a join (select distinct lang, source from docs) b
    on a.lang = b.lang and a.source <> b.source
  left join gaps g on g.lang = a.lang and g.source = a.source and g.item = b.source),
typical as (
  select lang, source, 'term' as part, term as item, (p - whole) * (p - whole) // whole as value
  from every where c > 0 and p > whole)
select lang, source, part, item, value::bigint as value, rank::int as rank from (
  select *, row_number() over (partition by lang, source, part order by value desc, item) as rank
  from (select * from pairs union all select * from typical))
where part = 'pair' or rank <= 200
"""
