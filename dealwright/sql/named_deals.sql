-- with: measured_deals
-- Measured deals with the names of their manager, contact and company.
SELECT d.*, m.name || ' ' || m.last_name AS manager_name, p.full_name AS contact_name, c.title AS company_name
FROM measured_deals d
LEFT JOIN managers m ON m.id = d.assigned_by_id
LEFT JOIN contacts p ON p.id = d.contact_id
LEFT JOIN companies c ON c.id = d.company_id
