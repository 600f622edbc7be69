CASE WHEN status BETWEEN 100 AND 599 THEN (status // 100) || 'xx' ELSE 'other' END
