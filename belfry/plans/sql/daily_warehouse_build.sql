select table_name, if(table_name like 'mart%', 'marts', 'core') as layer, row_count
from table_profiles
