SELECT line_id, item_pos, session_id, user_id, email, organization_id, terminal_type, os_type,
       os_version, host_arch, host_name, service_version
FROM session_info
