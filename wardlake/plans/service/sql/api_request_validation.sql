-- Every logged request's status and paging.
-- uses: validated_requests
SELECT request_id, route, status, row_limit, row_offset FROM validated_requests
