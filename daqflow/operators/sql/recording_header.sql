-- Header packets: the keyword text and the file-list text.
with p as (select recording_id, raw, hex(raw) as h, octet_length(raw) as size from header_packets),
hdr as (select recording_id,
  coalesce(size = 5121 and substr(h, 1, 2) = 'AC', false) as header_ok,
  case when size > 1 then split_part(decode(unhex(substr(h, 3, 2 * (4096)))), chr(0), 1) end as keyword_value,
  case when size > 4097 then split_part(decode(unhex(substr(h, 8195, 2 * (1024)))), chr(0), 1) end as keyword_value_files
  from p)
select * from hdr
