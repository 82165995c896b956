-- keyword=value lines of each header; the last line of a repeated keyword wins.
with p as (select recording_id, raw, hex(raw) as h, octet_length(raw) as size from header_packets),
hdr as (select recording_id,
  coalesce(size = 5121 and substr(h, 1, 2) = 'AC', false) as header_ok,
  case when size > 1 then split_part(decode(unhex(substr(h, 3, 2 * (4096)))), chr(0), 1) end as keyword_value,
  case when size > 4097 then split_part(decode(unhex(substr(h, 8195, 2 * (1024)))), chr(0), 1) end as keyword_value_files
  from p),
lines as (select recording_id, unnest(string_split(keyword_value, chr(10))) as line,
                 generate_subscripts(string_split(keyword_value, chr(10)), 1) as pos
          from hdr where keyword_value is not null),
l2 as (select recording_id, pos, regexp_replace(line, chr(13) || '$', '') as line from lines),
kv as (select recording_id, pos, trim(substr(line, 1, strpos(line, '=') - 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as keyword,
              trim(substr(line, strpos(line, '=') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as value
       from l2 where strpos(line, '=') > 0)
select recording_id, keyword, arg_max(value, pos) as value from kv where keyword <> '' group by recording_id, keyword
