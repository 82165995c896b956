-- name=checksum entries of each header's file list; the last entry of a repeated name wins.
with p as (select recording_id, raw, hex(raw) as h, octet_length(raw) as size from header_packets),
hdr as (select recording_id,
  coalesce(size = 5121 and substr(h, 1, 2) = 'AC', false) as header_ok,
  case when size > 1 then split_part(decode(unhex(substr(h, 3, 2 * (4096)))), chr(0), 1) end as keyword_value,
  case when size > 4097 then split_part(decode(unhex(substr(h, 8195, 2 * (1024)))), chr(0), 1) end as keyword_value_files
  from p),
e as (select recording_id, unnest(string_split(keyword_value_files, ';')) as entry,
             generate_subscripts(string_split(keyword_value_files, ';'), 1) - 1 as pos
      from hdr where keyword_value_files is not null),
kv as (select recording_id, pos::INTEGER as pos, trim(substr(entry, 1, strpos(entry, '=') - 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as file_name,
              trim(substr(entry, strpos(entry, '=') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as checksum
       from e where strpos(entry, '=') > 0)
select recording_id, file_name, arg_max(checksum, pos) as checksum, max(pos) as pos from kv group by recording_id, file_name
