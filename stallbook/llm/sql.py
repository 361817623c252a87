"""Brute-force DuckDB SQL reference implementations of the exact queries, used for testing."""

URL_VERDICTS = """
with urls as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
), rules(host, path, verdict) as (
    values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
select page_id, u.host, u.path, r.host || r.path as rule, coalesce(verdict, 'allow') as verdict
from urls u left join rules r
    on ends_with('.' || u.host, '.' || r.host) and starts_with(u.path, r.path)
qualify row_number() over (partition by page_id order by length(r.host || r.path) desc) = 1
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[i:i + 2], ' ') for i in range(1, greatest(len(words) - 1, 2))
    ]) as shingle
    from split where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by all
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b using (shingle) group by all
), links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, links.other from reached join links on reached.other = one
)
select doc_id, n as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached join sizes using (doc_id) group by doc_id, n
"""
